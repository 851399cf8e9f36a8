"""Bursts of failed payments on one device, a mark of stolen cards being tried.

The stream carries the failures that may still belong to a growing burst from batch to
batch. Once a burst is too old to grow, it is written out and its failures are dropped,
so the state holds recent failures only, however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskgrid.operators.history import micros
from riskgrid.streaming.versions import Versions

FAILURE = ["device_id", "attempt_ts", "payment_id", "order_id", "user_id"]
SLICE = 3_600_000_000  # microseconds of a device's time that one task looks at together


def with_burst_start(failures: DataFrame, gap_seconds: int) -> DataFrame:
    """``failures`` with the time of the first failure of the run that each belongs to, in microseconds.

    Every hour of a device is looked at on its own; what came before reaches it as two
    numbers, the last failure and the last start of a run. So a device with very many
    failures is spread over many tasks.
    """
    rows = failures.withColumn("clock", micros(F.col("attempt_ts"))).withColumn("slice", F.floor(F.col("clock") / SLICE))
    hour = Window.partitionBy("device_id", "slice").orderBy("clock")
    earlier = Window.partitionBy("device_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)

    def carried(df: DataFrame, value, name: str) -> DataFrame:
        hours = df.groupBy("device_id", "slice").agg(F.max(value).alias("newest"))
        return df.join(hours.select("device_id", "slice", F.max("newest").over(earlier).alias(name)), ["device_id", "slice"])

    rows = carried(rows, F.col("clock"), "failed_before")
    previous = F.coalesce(F.lag("clock").over(hour), "failed_before")
    begins = previous.isNull() | (F.col("clock") - previous > gap_seconds * 1_000_000)
    rows = carried(rows.withColumn("start", F.when(begins, F.col("clock"))), F.col("start"), "started_before")
    start = F.coalesce(F.max("start").over(hour.rangeBetween(Window.unboundedPreceding, 0)), "started_before")
    return rows.withColumn("burst", start).select(*failures.columns, "burst")


def bursts(failures: DataFrame, min_failures: int) -> DataFrame:
    """One row per run of at least ``min_failures``, from rows with their ``burst``."""
    return (failures.groupBy("device_id", "burst")
            .agg(F.min("attempt_ts").alias("burst_start"), F.max("attempt_ts").alias("burst_end"), F.count("*").alias("failures"),
                 F.count_distinct("order_id").alias("orders"), F.count_distinct("user_id").alias("accounts"))
            .where(F.col("failures") >= min_failures).drop("burst"))


def start_payment_bursts(payments_stream: DataFrame, order_devices: DataFrame, target: str, checkpoint: str,
                         gap_seconds: int = 600, min_failures: int = 3, lateness_seconds: int = 86_400,
                         available_now: bool = True) -> StreamingQuery:
    """Follow failed payments per device; ``order_devices`` gives an order's user_id and device_id.

    A run ends when the device has no failure for more than ``gap_seconds``. Failures may
    arrive up to ``lateness_seconds`` after a newer one; what comes later still is ignored,
    as are repeated payment_ids.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        state = Versions(batch.sparkSession, target)
        last = state.latest(before=batch_id)
        failed = (batch.where("status = 'failed' and attempt_ts is not null and device_id is not null").select(*FAILURE))
        if last:
            old = F.lit(int(last.note))
            failed = state.read("open", last).unionByName(failed.where(micros(F.col("attempt_ts")) >= old))
        rows = with_burst_start(failed.dropDuplicates(["payment_id"]), gap_seconds).persist()
        try:
            newest = rows.agg(F.max(micros(F.col("attempt_ts")))).first()[0]
            oldest = max(int(last.note) if last else -2**62, (newest or -2**62) - lateness_seconds * 1_000_000)
            ends = rows.groupBy("device_id", "burst").agg(F.max(micros(F.col("attempt_ts"))).alias("end"))
            over = ends.where(F.col("end") + gap_seconds * 1_000_000 < oldest).drop("end")
            state.write(batch_id, {"closed": bursts(rows.join(over, ["device_id", "burst"], "left_semi"), min_failures),
                                   "open": rows.join(over, ["device_id", "burst"], "left_anti").select(*FAILURE)}, str(oldest))
        finally:
            rows.unpersist()

    known = payments_stream.join(order_devices.select("order_id", "user_id", "device_id"), "order_id")
    writer = known.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
    if available_now:
        query.awaitTermination()
    return query


def read_payment_bursts(spark: SparkSession, target: str, gap_seconds: int = 600, min_failures: int = 3) -> DataFrame:
    """All bursts so far, those that may still grow included."""
    state = Versions(spark, target)
    last = state.latest()
    if last is None:
        return spark.createDataFrame([], "device_id string, burst_start timestamp_ntz, burst_end timestamp_ntz, "
                                         "failures long, orders long, accounts long")
    return state.read_all("closed").unionByName(bursts(with_burst_start(state.read("open", last), gap_seconds), min_failures))
