"""The whole batch job, and the outputs that a run publishes.

Outputs are published through ``RunPublisher``: each run writes into its own
folder and becomes current only when its commit marker is written, so a
stopped run leaves the previous outputs current and intact, and a rerun over
the same inputs publishes the same tables.

The enriched fact is written first and read back; the user-week fact and the
queue are built from the written fact, which cuts the lineage and keeps the
fact from being recomputed for each output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskgrid.plans.cleaning import data_quality_report, quarantine_orders
from riskgrid.plans.context import RiskData
from riskgrid.plans.marts import evidence_queue
from riskgrid.session import scratch_path
from riskgrid.sources.sinks import RunPublisher, read_table

FACT, WEEKLY, QUEUE = "fact_orders_enriched", "fact_user_risk_weekly", "investigation_queue"


def run_batch(data: RiskData, output_root: str, queue_format: str = "csv", csv_copies: bool = False) -> DataFrame:
    """Build and publish all outputs of a run; return rows read and written per main table.

    Beside the fact, the user-week fact and the queue, a run publishes the clean
    users, sessions and orders, the quarantined order rows, the data-quality report
    and the evidence sheet (CSV). With ``csv_copies`` the two facts are published
    as CSV too, under their names with the ending ``_csv``.
    """
    spark, raw = data.spark, data.raw
    pub = RunPublisher(spark, output_root)

    def publish(name: str, df: DataFrame, fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
        return read_table(spark, pub.write(name, df, fmt, partition_by), fmt)

    run = RiskData(spark, raw)  # what follows reads the written clean tables
    run.users = publish("users_clean", data.users)
    run.sessions = publish("sessions_clean", data.sessions)
    run.orders = publish("orders_clean", data.orders)
    fact = publish(FACT, run.fact_by_week, partition_by=["week_start"])
    weekly = publish(WEEKLY, run.weekly(fact))
    queue = publish(QUEUE, run.queue(fact), queue_format)
    publish("evidence_queue", evidence_queue(fact), "csv")
    publish("order_quarantine", quarantine_orders(raw["shop_orders"]))
    publish("data_quality_report", data_quality_report(
        raw["users"], raw["sessions"], raw["shop_orders"], raw["order_items"], raw["payments"], raw["refunds"],
        raw["coupons"], raw["products"], run.orders))
    if csv_copies:
        publish(f"{FACT}_csv", fact, "csv")
        publish(f"{WEEKLY}_csv", weekly, "csv")
    tables = {**{name: raw[name] for name in ("users", "sessions", "shop_orders")}, FACT: fact, WEEKLY: weekly, QUEUE: queue}
    counts = {name: table.count() for name, table in tables.items()}
    pub.commit(counts)
    return spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")


# What a run owes its readers, and in which form.
OUTPUT_FORMATS = {
    "orders_clean": "table", "users_clean": "table", "sessions_clean": "table", "order_quarantine": "table",
    "data_quality_report": "table", FACT: "csv", WEEKLY: "csv", QUEUE: "csv", "evidence_queue": "csv",
}


def publish_run_outputs(data: RiskData, output_root: str) -> DataFrame:
    """Publish the nine outputs of a run as one set; return each one's format and its rows when read back.

    Clean tables, quarantined rows and the quality report are tables, the facts, queue
    and evidence sheet headed CSV files. The facts grow with all orders, so their files are
    gzipped, which CSV readers open by their ending. Readers see a run's outputs only once all nine
    are complete, so a rerun replaces them together and a stopped one changes nothing.
    """
    spark, raw = data.spark, data.raw
    pub = RunPublisher(spark, output_root)

    def publish(name: str, df: DataFrame) -> DataFrame:
        fmt = "csv" if OUTPUT_FORMATS[name] == "csv" else "parquet"
        return read_table(spark, pub.write(name, df, fmt, compression="gzip" if name in (FACT, WEEKLY) else None), fmt)

    run = RiskData(spark, raw)  # what follows reads the written clean tables
    run.users, run.sessions, run.orders = (publish(f"{name}_clean", getattr(data, name)) for name in ("users", "sessions", "orders"))
    working_copy = scratch_path(spark, "run-fact")  # CSV has no types, so the other outputs read this one
    run.fact.write.parquet(working_copy)
    fact = spark.read.parquet(working_copy)
    written = {
        "users_clean": run.users, "sessions_clean": run.sessions, "orders_clean": run.orders,
        "order_quarantine": publish("order_quarantine", quarantine_orders(raw["shop_orders"])),
        "data_quality_report": publish("data_quality_report", data_quality_report(
            raw["users"], raw["sessions"], raw["shop_orders"], raw["order_items"], raw["payments"], raw["refunds"],
            raw["coupons"], raw["products"], run.orders)),
        FACT: publish(FACT, fact), WEEKLY: publish(WEEKLY, run.weekly(fact)), QUEUE: publish(QUEUE, run.queue(fact)),
        "evidence_queue": publish("evidence_queue", evidence_queue(fact)),
    }
    counts = {name: written[name].count() for name in OUTPUT_FORMATS}
    pub.commit(counts)
    return spark.createDataFrame([(name, fmt, counts[name]) for name, fmt in OUTPUT_FORMATS.items()],
                                 "output string, format string, rows bigint")
