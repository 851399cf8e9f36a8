"""Table sinks.

``write_csv`` overwrites a single output in place, the way a one-off export is
written. ``RunPublisher`` writes a set of outputs so that
readers only ever see a complete set: each run writes into its own folder and
becomes visible by writing its commit marker last. A stopped run leaves no
marker, so the previous outputs stay current and intact; a rerun writes a new
complete folder. Earlier runs' folders are left for a retention job to remove.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Timestamps keep their microseconds in text outputs (the default format stops
# at milliseconds), so a CSV output reads back to the same values.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _csv_options(writer, header: bool = True):
    """Texts are written as they are: surrounding blanks stay, quotes are doubled, backslashes mean nothing."""
    return (writer.option("header", header).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT).option("timestampFormat", CSV_TIMESTAMP_FORMAT))


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Overwrite ``path`` with ``df`` as headed CSV; an empty table keeps its header."""
    _csv_options(df.write.mode("overwrite"), header).csv(path)


def read_table(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Read an output back; CSV values may hold quotes and line breaks."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"').option("multiLine", True)
    return reader.load(path)


def new_run_id() -> str:
    """Sortable id: UTC time of the run, then a random suffix."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class RunPublisher:
    """Write-then-publish outputs under ``root``.

    Layout: ``root/runs/<run_id>/<table>/`` holds the data and
    ``root/commits/<run_id>/`` the marker of a finished run.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or new_run_id()

    def table_path(self, table: str, run_id: str | None = None) -> str:
        return f"{self.root}/runs/{run_id or self.run_id}/{table}"

    def write(self, table: str, df: DataFrame, fmt: str = "parquet", partition_by: list[str] | None = None,
              compression: str | None = None) -> str:
        path = self.table_path(table)
        writer = df.write.mode("overwrite").format(fmt)
        if fmt == "csv":
            writer = _csv_options(writer)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if compression:
            writer = writer.option("compression", compression)
        writer.save(path)
        return path

    def commit(self, row_counts: dict[str, int]) -> None:
        """Publish the run; its marker records the rows written per table."""
        rows = [(self.run_id, name, int(n)) for name, n in row_counts.items()]
        marker = self.spark.createDataFrame(rows, "run_id string, table_name string, rows bigint")
        marker.coalesce(1).write.mode("overwrite").json(f"{self.root}/commits/{self.run_id}")

    def latest_run(self) -> str | None:
        return latest_committed_run(self.spark, self.root)


def latest_committed_run(spark: SparkSession, root: str) -> str | None:
    """Id of the newest run whose commit marker exists, or None."""
    try:
        markers = spark.read.schema("run_id string, table_name string, rows bigint").json(
            f"{root.rstrip('/')}/commits/*")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = markers.agg(F.max("run_id").alias("run_id")).first()
    return row["run_id"] if row else None


def read_published(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read ``table`` from the newest committed run under ``root``."""
    run_id = latest_committed_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no committed run under {root}")
    return read_table(spark, f"{root.rstrip('/')}/runs/{run_id}/{table}", fmt)
