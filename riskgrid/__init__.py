"""riskgrid: order fraud-risk analytics on Spark.

The library cleans raw e-commerce tables (users, sessions, orders, order lines,
payments, shipments, refunds, coupons, products), derives fraud signals, scores
every order under a configurable rule profile, and builds the enriched order
fact, the user-week risk fact, the investigation queue and the reports and
fraud-control readouts that sit on top of them.

Every job is a function from DataFrames to a DataFrame; ``riskgrid.jobs`` wires
them to a folder of input tables.
"""

__all__ = ["jobs"]
