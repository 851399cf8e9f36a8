"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the previous one kept and returns what it
keeps, with the same columns. The last stage returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.llm.decontamination import find_benchmark_passages
from riskgrid.llm.line_dedup import remove_repeated_lines
from riskgrid.llm.near_duplicates import near_duplicate_groups
from riskgrid.llm.packing import pack_pieces, token_pieces
from riskgrid.llm.quality import score_quality
from riskgrid.llm.queries import read, tokenizer_file
from riskgrid.llm.storage import Workspace


def apart(docs: DataFrame, added: str, stage) -> DataFrame:
    """``stage(docs)``, which adds the column ``added``; an input column of that name is set aside and comes back."""
    aside = f"{added} of the input"
    if added not in docs.columns:
        return stage(docs).select(docs.columns)
    done = stage(docs.withColumnRenamed(added, aside))
    return done.select(*[F.col(f"`{aside if c == added else c}`").alias(c) for c in docs.columns])


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model scores 0.5 or more."""
    labels = read(spark, sf_dir, "labels")
    return apart(docs, "quality_score", lambda rows: score_quality(rows, labels, F.lit(True)).where("quality_score >= 0.5"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that resemble earlier ones. Those left without any word go."""
    def clean(rows: DataFrame) -> DataFrame:
        left = remove_repeated_lines(rows).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
        if "n_chars" not in rows.columns:
            return left
        return left.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars"))
                               .otherwise(F.length("text")).cast(rows.schema["n_chars"].dataType))

    return apart(docs, "n_removed", clean)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows that repeat both doc_id and text are reduced to one. Rows that share an id but
    not their text can't be told apart by it and all stay.
    """
    again = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 and doc_id is not null").select("doc_id")
    repeated = docs.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    once = docs.join(again, "doc_id", "left_anti").select(docs.columns).unionByName(repeated.select(docs.columns))
    unclear = repeated.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    others = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct().join(unclear, "doc_id", "left_anti")
    return once.join(others, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_benchmark_passages(docs, read(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their place in training sequences of 2048 tokens."""
    return pack_pieces(token_pieces(docs, tokenizer_file(), length=2048), capacity=2048)


STAGES = [
    ("quality", good_documents),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is written and read again."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, sf_dir))
    return docs
