"""The corpus operations applied to the tables of a folder.

Every function takes a Spark session and a folder that holds ``documents``,
``labels`` and the other tables as Parquet, and returns a DataFrame.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.llm import near_duplicates, packing, quality, toxicity, warc
from riskgrid.llm.decontamination import find_benchmark_passages
from riskgrid.llm.embedding_links import link_embeddings
from riskgrid.llm.licenses import find_licenses
from riskgrid.llm.line_dedup import remove_repeated_lines
from riskgrid.llm.repeated_passages import remove_repeated_passages
from riskgrid.llm.storage import fold
from riskgrid.llm.url_filters import UrlRule, judge_urls
from riskgrid.llm.vector_codes import compress_vectors


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from learning."""
    held_out = fold("doc_id", 3) == 1
    scored = quality.score_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"), ~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         F.col("quality_score").alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out from learning."""
    held_out = fold("doc_id", 4) == 2
    scored = toxicity.score_toxicity(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"), ~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         F.col("toxicity_score").alias("score")).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their place in sequences of 2048 tokens."""
    pieces = packing.token_pieces(read(spark, tables_dir, "documents"), tokenizer_file(), length=2048)
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(digests, capacity=2048)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles agree to 80 % or more."""
    return near_duplicates.near_duplicate_groups(read(spark, tables_dir, "documents"), width=2, percent=80)


URL_RULES = [UrlRule("allow", "com"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/"),
             UrlRule("block", "net", "/es/"), UrlRule("block", "net", "/fr/")]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every crawled page."""
    return judge_urls(read(spark, tables_dir, "pages"), URL_RULES)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other numbers, names or units."""
    return find_benchmark_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices found in the documents."""
    return find_licenses(read(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that resemble earlier ones."""
    return remove_repeated_lines(read(spark, tables_dir, "documents")).select("doc_id", "text", "n_removed")


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-equal embeddings within each label."""
    return link_embeddings(read(spark, tables_dir, "embeddings"), cosine=0.93)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document's bytes after removal of the passages of 400 bytes that repeat anywhere."""
    left = remove_repeated_passages(read(spark, tables_dir, "documents"), size=400)
    return left.select("doc_id", (F.length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page, written to WARC archives and read back from them."""
    index, folder = warc.write_archives(read(spark, tables_dir, "pages"), min_revisit_bytes=1000)
    return warc.read_records(index, folder).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, the error summed per label, and a digest of the codebooks."""
    codes, books = compress_vectors(read(spark, tables_dir, "embeddings"), parts=16, size=64, rounds=2)
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(totals, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
