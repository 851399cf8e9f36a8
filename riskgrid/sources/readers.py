"""Readers for the raw inputs.

Every reader binds columns by name, casts them to the declared type, fills
absent optional columns with typed nulls, and fails the load when a required
column is missing. Casts run in ANSI mode, so unparseable values raise instead
of turning silently into nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.sources.schemas import REQUIRED, SCHEMAS

# Text values that CSV exports use for a missing value (the default missing
# markers of common dataframe CSV readers); they read as null.
CSV_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


# Marks, in a column's metadata, that the input has no such column.
ABSENT = "absent"


class MissingColumnError(ValueError):
    """A raw input lacks a column the jobs need."""


def conform(df: DataFrame, table: str, keep_extra: bool = False) -> DataFrame:
    """Bind ``df`` to the declared schema of ``table`` by column name."""
    schema = SCHEMAS[table]
    present = set(df.columns)
    missing = [c for c in REQUIRED[table] if c not in present]
    if missing:
        raise MissingColumnError(f"{table}: required column(s) missing: {', '.join(missing)}")
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name, metadata={ABSENT: True}))
    if keep_extra:
        declared = {f.name for f in schema.fields}
        cols.extend(F.col(c) for c in df.columns if c not in declared)
    return df.select(*cols)


def table_path(root: str, table: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{table}.{fmt}"


def read_parquet_table(spark: SparkSession, root: str, table: str, keep_extra: bool = False) -> DataFrame:
    """Read ``<root>/<table>.parquet`` (a file or a folder of files)."""
    return conform(spark.read.parquet(table_path(root, table)), table, keep_extra)


def _null_tokens(column: str) -> Column:
    c = F.col(f"`{column}`")
    return F.when(c.isin(*CSV_NULL_TOKENS), F.lit(None)).otherwise(c).alias(column)


def read_csv_table(spark: SparkSession, path: str, table: str, keep_extra: bool = False,
                   multi_line: bool = False) -> DataFrame:
    """Read a headed CSV export: columns bind by header name, as text first.

    A large file is split over many tasks. Only exports whose quoted texts hold line
    breaks need ``multi_line``, which leaves each file to a single task.

    Reading every column as text and casting afterwards keeps binding by name
    (an explicit CSV schema would bind by position) and lets the missing-value
    markers become nulls before the typed cast.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
           .option("mode", "FAILFAST").csv(path))
    return conform(raw.select(*[_null_tokens(c) for c in raw.columns]), table, keep_extra)


def read_products_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalogue export: a JSON document holding an array of objects."""
    raw = spark.read.option("multiLine", True).schema(SCHEMAS["products"]).json(path)
    return conform(raw, "products")


def read_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet",
               keep_extra: bool = False, multi_line: bool = False) -> DataFrame:
    if fmt == "parquet":
        return read_parquet_table(spark, root, table, keep_extra)
    if fmt == "csv":
        return read_csv_table(spark, table_path(root, table, "csv"), table, keep_extra, multi_line)
    if fmt == "json" and table == "products":
        return read_products_json(spark, table_path(root, table, "json"))
    raise ValueError(f"unsupported format {fmt!r} for {table}")
