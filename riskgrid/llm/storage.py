"""Intermediate tables in the shared checkpoint folder, and bounded label samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.session import scratch_path


class Workspace:
    """Written intermediate tables of one job run.

    ``keep`` writes a table below ``spark.checkpoint.dir`` and reads it back, so
    later steps start from files that every executor can reach and a lost
    executor costs no recomputation. ``drop`` deletes a table that this same
    workspace wrote, once nothing reads it any more.
    """

    def __init__(self, spark, purpose: str):
        self.spark = spark
        self.root = scratch_path(spark, purpose)
        self.paths: list[str] = []

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self.paths)}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths.append(path)
        table.workspace_path = path
        return table

    def drop(self, table: DataFrame) -> None:
        path = table.workspace_path
        if path in self.paths:
            where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)


def fold(key: str, folds: int):
    """Stable fold number of a row: CRC-32 of the key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, training, max_rows: int) -> DataFrame:
    """At most ``max_rows`` documents with a label, as (text, label), chosen by a hash of doc_id.

    ``training`` is a condition on doc_id that says which rows may be learned
    from. Only the ids and labels are sorted and limited; that table has a known
    bound (about 16 bytes a row), so it is broadcast and no text is shuffled.
    Rows without id, label or text are left out. Repeated label rows of a
    document count once, with their largest label.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & training)
              .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return (docs.where(F.col("text").isNotNull()).select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id").select("text", "label"))


def only_keys(df: DataFrame, keys: DataFrame, key: str, broadcast_rows: int = 2_000_000) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``keys``, a table of distinct numbers.

    Up to ``broadcast_rows`` keys (8 bytes each) are broadcast, which leaves the
    rows of ``df`` in place; more keys take a shuffled join.
    """
    few = keys.count() <= broadcast_rows
    return df.join(F.broadcast(keys) if few else keys, key, "left_semi")
