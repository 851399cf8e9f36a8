"""A published order fact, kept up to date as raw rows are added.

Next to the fact lie the clean tables and the keyed aggregates behind it. A refresh
merges new rows into the clean tables in one pass. Of the order lines and payments it
computes the aggregates anew only for orders that new rows touch; counts over orders and
sessions come from the clean tables, of which they need a column or two. The fact itself
is put together again: its cut-offs and z-scores depend on all orders, so one new order
can change the flags of any old one. Since every refresh replaces the whole fact, its
rows are written where they are instead of being exchanged once more by week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.operators.dedup import keep_earliest
from riskgrid.plans import cleaning
from riskgrid.plans.batch_run import FACT
from riskgrid.plans.context import RiskData
from riskgrid.plans.marts import assemble_fact, fact_aggregates
from riskgrid.sources.sinks import RunPublisher, latest_committed_run, read_published

EARLIEST = {"shop_orders": "order_id", "users": "user_id", "sessions": "session_id"}


def _publish(pub: RunPublisher, raw: dict[str, DataFrame], earliest: dict[str, DataFrame], aggregate) -> DataFrame:
    """Write the earliest versions, the aggregates that ``aggregate`` makes of them, and the fact; then commit."""
    def kept(name: str, table: DataFrame) -> DataFrame:
        return pub.spark.read.schema(table.schema).parquet(pub.write(name, table))

    first = {name: kept(f"earliest_{name}", table) for name, table in earliest.items()}
    orders, sessions = cleaning.apply_order_defaults(first["shop_orders"]), first["sessions"]
    users = first["users"].withColumn("email", F.lower("email"))
    parts = fact_aggregates(orders, sessions, raw["coupons"], raw["order_items"], raw["products"], raw["payments"])
    results = {name: kept(name, aggregate(name, *part)) for name, part in parts.items()}
    fact = assemble_fact(orders, users, sessions, raw["coupons"], results)
    path = pub.write(FACT, fact)
    pub.commit({FACT: pub.spark.read.parquet(path).count()})
    return read_published(pub.spark, pub.root, FACT)


def publish_fact(data: RiskData, fact_root: str) -> DataFrame:
    """Build the fact and all that its refreshes start from, and publish them under ``fact_root``."""
    earliest = {name: keep_earliest(data.raw[name], key, "ingested_ts") for name, key in EARLIEST.items()}
    return _publish(RunPublisher(data.spark, fact_root), data.raw, earliest, lambda name, key, rows, compute: compute(rows))


def refresh_fact(data: RiskData, added: dict[str, DataFrame], fact_root: str) -> DataFrame:
    """Bring the published fact up to date: ``data`` has all rows now present, ``added`` those new since, by table.

    The result equals a fact built from all rows. Until it is complete, readers keep
    seeing the previous one, and a stopped refresh can simply be run again. A change of
    the coupon or product master concerns every order, so the fact is then built anew.
    """
    spark = data.spark
    last = latest_committed_run(spark, fact_root)
    if last is None or {"coupons", "products"} & set(added):
        return publish_fact(data, fact_root)
    pub = RunPublisher(spark, fact_root)

    def before(name: str) -> DataFrame:
        return spark.read.parquet(pub.table_path(name, last))

    earliest = {}
    for name, key in EARLIEST.items():
        table = before(f"earliest_{name}")
        if name in added:
            table = keep_earliest(table.unionByName(added[name].select(*table.columns)), key, "ingested_ts")
        earliest[name] = table
    sources = {"item_stats": "order_items", "top_category": "order_items", "payment_failures": "payments",
               "device_type_counts": "sessions"}

    def aggregate(name: str, key: str, rows: DataFrame, compute) -> DataFrame:
        source = sources.get(name, "shop_orders")
        if source not in added:
            return before(name)
        if source in EARLIEST:
            return compute(rows)
        keys = added[source].select(key).distinct()
        new = compute(rows.join(keys, key, "left_semi"))
        return before(name).join(keys, key, "left_anti").select(*new.columns).unionByName(new)

    return _publish(pub, data.raw, earliest, aggregate)


def published_fact(spark: SparkSession, fact_root: str) -> DataFrame:
    return read_published(spark, fact_root, FACT).select(
        "order_id", "risk_score", "risk_band", "top_risk_reasons", F.col("week_start").cast("date"))
