"""One object that reads the raw tables once and hands out derived tables.

Derived DataFrames are built lazily and cached on the object, so every job
that needs clean orders or the fact gets the same logical plan; Spark then
reuses identical exchanges inside a query. Nothing here is materialised: jobs
that write several outputs persist or write the fact themselves.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.functions.columns import email_has_label
from riskgrid.plans import cleaning, features as feat, marts
from riskgrid.sources.readers import read_table
from riskgrid.sources.schemas import TABLES

# Disposable-mail domain labels.
DISPOSABLE_EMAIL_LABELS = ("tempmail", "10minutemail", "guerrillamail")


class RiskData:
    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame]):
        self.spark = spark
        self.raw = tables

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, fmt: str = "parquet", multi_line: bool = False) -> "RiskData":
        """Read ``<root>/<table>.<fmt>`` for every raw table; ``multi_line`` for CSV texts with line breaks."""
        tables = {}
        for name in TABLES:
            table_fmt = "json" if (fmt == "csv" and name == "products") else fmt
            tables[name] = read_table(spark, root, name, table_fmt, name == "shop_orders", multi_line)
        return cls(spark, tables)

    def __getattr__(self, name: str) -> DataFrame:
        raw = self.__dict__.get("raw", {})
        if name in raw:
            return raw[name]
        raise AttributeError(name)

    # cleaning
    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw["shop_orders"])

    @cached_property
    def users(self) -> DataFrame:
        return cleaning.clean_users(self.raw["users"])

    @cached_property
    def sessions(self) -> DataFrame:
        return cleaning.clean_sessions(self.raw["sessions"])

    # features
    @cached_property
    def base(self) -> DataFrame:
        return feat.base_rows(self.orders, self.users, self.sessions, self.raw["coupons"])

    @cached_property
    def order_coupon_rows(self) -> DataFrame:
        """The base row set without the user and session columns (same rows)."""
        return feat.order_coupon_rows(self.orders, self.raw["coupons"])

    @cached_property
    def base_with_qty(self) -> DataFrame:
        return self.order_coupon_rows.join(feat.item_stats(self.raw["order_items"]), "order_id", "left")

    @cached_property
    def base_with_category(self) -> DataFrame:
        return self.base.join(feat.top_category(self.raw["order_items"], self.raw["products"]), "order_id", "left")

    @cached_property
    def fact(self) -> DataFrame:
        return self._fact()

    @cached_property
    def fact_by_week(self) -> DataFrame:
        """The same fact with the rows of a week together, to be written by week."""
        return self._fact(by_week=True)

    def _fact(self, **options) -> DataFrame:
        return marts.enrich_orders(self.orders, self.users, self.sessions, self.raw["coupons"],
                                   self.raw["order_items"], self.raw["products"], self.raw["payments"], **options)

    # refunds and returns
    @cached_property
    def refund_totals(self) -> DataFrame:
        return marts.order_refund_totals(self.raw["refunds"])

    @cached_property
    def user_refunds(self) -> DataFrame:
        return marts.user_refund_totals(self.refund_totals, self.orders)

    @cached_property
    def rto(self) -> DataFrame:
        return marts.rto_orders(self.raw["shipments"])

    @cached_property
    def user_rto(self) -> DataFrame:
        return marts.user_rto_counts(self.orders, self.rto)

    # outputs
    def weekly(self, fact: DataFrame | None = None) -> DataFrame:
        return marts.user_week_risk(self.fact if fact is None else fact, self.user_refunds, self.user_rto)

    def queue(self, fact: DataFrame | None = None, sort: bool = True) -> DataFrame:
        return marts.investigation_queue(self.fact if fact is None else fact, sort)

    # user signals used by the alternative profiles
    @cached_property
    def suspicious_users(self) -> DataFrame:
        return self.users.select("user_id", F.when(email_has_label(F.col("email"), DISPOSABLE_EMAIL_LABELS), 1)
                                 .otherwise(0).cast("int").alias("suspicious_email_flag"))
