"""Near-duplicate documents: circulant MinHash, banding, and exact Jaccard on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.llm.components import connected_components
from riskgrid.llm.embedding_links import joined
from riskgrid.llm.hashing import LOWER_CASE, SpanHashes, mix, text_chunks, word_bounds
from riskgrid.llm.storage import Workspace, only_keys

SLOTS = 1 << 18
ROWS, BANDS = 5, 32
BLOCK, BLOCK_SHINGLES = 256, 1 << 20
VOCABULARY = 2048


@lru_cache(maxsize=1)
def shifted_permutation() -> np.ndarray:
    """Row s holds the second permutation's values at slots s, s+1, ... (circularly), one per coordinate."""
    order = np.random.default_rng(7).permutation(SLOTS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[:ROWS * BANDS]]), ROWS * BANDS)


def circulant_signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash coordinates from two permutations: the first deals the shingles to slots, the second,
    shifted by one slot for each coordinate, orders them."""
    slots = (shingles >> np.uint64(46)).astype(np.int64)
    least = np.full(ROWS * BANDS, SLOTS, dtype=np.uint32)
    for at in range(0, len(slots), 4096):
        np.minimum(least, shifted_permutation()[slots[at:at + 4096]].min(axis=0), out=least)
    return least


def band_keys(shingles: np.ndarray) -> np.ndarray:
    bands = circulant_signature(shingles).reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for column in bands.T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column + np.uint64(1))
    return key


def shingle_sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row id, sorted distinct shingle hashes) of every row; fewer than ``width`` words make one shingle."""
    for rows, data, bounds in text_chunks(batch):
        starts, ends = word_bounds(data, bounds)
        words = SpanHashes(LOWER_CASE[data]).of(starts, ends)
        first = np.searchsorted(starts, bounds)
        for at, row in enumerate(rows.column(0).to_pylist()):
            own = words[first[at]:first[at + 1]]
            count = max(min(1, len(own)), len(own) - width + 1)
            shingles = np.full(count, len(own) if len(own) < width else width, dtype=np.uint64)
            for k in range(min(width, len(own))):
                shingles = mix(shingles * np.uint64(0x9E3779B97F4A7C15) + own[k:k + count])
            yield row, np.unique(shingles)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per document: its set's size and hash, and its band keys."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.int64()),
                        ("bands", pa.list_(pa.int64()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, len(found), int(mix(np.bitwise_xor.reduce(mix(found ^ np.uint64(0x5851F42D4C957F2D)),
                                                                     keepdims=True) + found.sum()).view(np.int64)[0]),
                     band_keys(found).view(np.int64) if len(found) else [])
                    for doc, found in shingle_sets(batch, width)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field
                                                  in zip(zip(*rows), schema)], schema=schema)

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(sign, "doc_id long, n_shingles long, set_key long, bands array<long>"))


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """(id, shingles) with the whole set of each document; one row for each id."""
    schema = pa.schema([("id", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = list(shingle_sets(batch.slice(at, 500), width))
                yield pa.RecordBatch.from_arrays([pa.array([row for row, _ in rows], pa.int64()),
                                                  pa.array([found.view(np.int64) for _, found in rows],
                                                           pa.list_(pa.int64()))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "id long, shingles array<long>")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least ``percent`` of their union."""
    a, b = (sets.select(F.col("id").alias(side), F.col("shingles").alias(f"{side}_set")) for side in "ab")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(a, "a").join(b, "b")
            .where(100 * shared >= percent * (F.size("a_set") + F.size("b_set") - shared)).select("a", "b"))


def open_pairs(members: DataFrame) -> DataFrame:
    """Buckets that still hold documents of different groups: their largest group, the number of pairs
    across groups, and the documents and shingles in all and outside the largest group."""
    sizes = members.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.sum("size").alias("shingles"))
    total, alike = F.sum("n"), F.sum(F.col("n") * F.col("n"))
    return (sizes.groupBy("bucket").agg(F.max(F.struct("n", "component", "shingles")).alias("top"), total.alias("all"),
                                        F.sum("shingles").alias("all_shingles"), ((total * total - alike) / 2).cast("long").alias("pairs"))
            .where("pairs > 0")
            .select("bucket", "pairs", "all", "all_shingles", F.col("top.component").alias("main"),
                    (F.col("all") - F.col("top.n")).alias("others"), (F.col("all_shingles") - F.col("top.shingles")).alias("other_shingles")))


def leader_pairs(members: DataFrame) -> DataFrame:
    """Every document of a bucket beside the bucket's smallest id, if they are in different groups."""
    leaders = members.groupBy("bucket").agg(F.min(F.struct("id", "component", "size")).alias("leader"))
    return (members.join(leaders, "bucket").where(F.col("component") != F.col("leader.component"))
            .select(F.col("leader.id").alias("a"), F.col("id").alias("b"), F.col("leader.size").alias("a_size"),
                    F.col("size").alias("b_size")))


def shared_counts(a: pa.ListArray, b: pa.ListArray) -> np.ndarray:
    """The number of values that each set of ``a`` shares with each set of ``b``."""
    known = np.unique(b.flatten().to_numpy())
    places = []
    for sets in (a, b):
        values = sets.flatten().to_numpy()
        row = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
        at = np.minimum(np.searchsorted(known, values), len(known) - 1)
        hit = known[at] == values
        order = np.argsort(at[hit], kind="stable")
        places.append((row[hit][order], at[hit][order]))
    shared = np.zeros((len(a), len(b)))
    for first in range(0, len(known), VOCABULARY):
        tables = []
        for sets, (row, at) in zip((a, b), places):
            part = slice(*np.searchsorted(at, [first, first + VOCABULARY]))
            table = np.zeros((len(sets), min(VOCABULARY, len(known) - first)), dtype=np.float32)
            table[row[part], at[part] - first] = 1
            tables.append(table)
        shared += tables[0] @ tables[1].T
    return shared


def links_in_buckets(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all documents of a bucket which similar pairs join.

    The documents outside a bucket's largest group are listed in blocks, and each
    block meets the whole bucket, slice by slice. A task compares the full sets of
    one block and one slice. It returns each linked document beside the smallest one
    that it reaches there, never the pairs.
    """
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, listed = rows.column("id").to_numpy(), rows.column("listed").to_numpy()
        sides = [rows.filter(pa.array(side)).column("shingles").combine_chunks() for side in (~listed, listed)]
        size = [side.value_lengths().to_numpy() for side in sides]
        if not len(size[0]) or not len(size[1]):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        shared = shared_counts(*sides)
        i, j = np.nonzero(100 * shared >= percent * (size[0][:, None] + size[1] - shared))
        names, row = np.unique(ids, return_inverse=True)
        root = joined(row[~listed][i], row[listed][j], len(names))
        linked = np.flatnonzero(root != np.arange(len(names)))
        return pa.table({"a": names[linked], "b": names[root[linked]]})

    blocks = F.greatest(F.ceil(F.col("others") / BLOCK), F.ceil(F.col("other_shingles") / BLOCK_SHINGLES))
    slices = F.greatest(F.ceil(F.col("all") / (4 * BLOCK)), F.ceil(F.col("all_shingles") / BLOCK_SHINGLES))
    place = F.xxhash64("id", "bucket")
    listed = (members.where(F.col("component") != F.col("main"))
              .select("id", "bucket", F.lit(True).alias("listed"), F.pmod(place, blocks).alias("block"),
                      F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("slice")))
    met = members.select("id", "bucket", F.lit(False).alias("listed"), F.pmod(place, slices).alias("slice"),
                         F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))
    return (listed.unionByName(met).join(sets, "id").groupBy("bucket", "block", "slice")
            .applyInArrow(compare, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Documents linked by the Jaccard similarity of their word shingles, as connected groups.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable by
    links) and kept (whether the row holds that id). Texts without words, nulls
    included, have no shingles and stay alone. Rows that repeat a doc_id, or have
    none, each keep a row of their own.

    Documents with equal sets are first reduced to the one with the smallest id.
    In each band bucket every document is then compared with the bucket's leader,
    the smallest id, so a bucket of n near copies takes n comparisons. While
    leaders still join groups, the next smallest ids lead in turn. At the end
    every pair that shares a bucket and is in different groups is compared inside the
    tasks, in blocks, so no candidate goes unchecked and no list of pairs arises. With 32 bands of 5 rows a pair at 80 % misses all
    buckets with a probability of 3 in a million.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    signed = work.keep(signatures(docs, width))
    classes = work.keep(signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
                        .groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("id")))
    firsts = signed.join(classes.select(F.col("id").alias("doc_id"), "set_key"), ["doc_id", "set_key"])
    members = firsts.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("id"),
                            F.col("n_shingles").alias("size")).distinct()
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = work.keep(members.join(shared, "bucket").withColumn("component", F.col("id")))
    involved = members.select(F.col("id").alias("doc_id")).distinct()
    sets = work.keep(full_sets(only_keys(docs, involved, "doc_id"), width).dropDuplicates(["id"]))
    enough = 10 * sets.count()
    links, groups, before, left = None, None, None, None
    while not members.isEmpty():
        last = left is not None and (left <= enough or 2 * left > before)
        if last:
            found = work.keep(links_in_buckets(members, sets, percent))
        else:
            pairs = (leader_pairs(members).where(100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size"))
                     .select("a", "b").distinct())
            found = work.keep(similar_pairs(pairs, sets, percent))
        links = found if links is None else links.unionByName(found)
        groups = work.keep(connected_components(links, work))
        if last:
            break
        leaders = members.groupBy("bucket").agg(F.min("id").alias("led"))
        members = (members.join(leaders, "bucket").where(F.col("id") != F.col("led")).drop("component")
                   .join(groups.withColumnRenamed("node", "id"), "id", "left")
                   .select("bucket", "id", "size", F.coalesce("component", "id").alias("component")))
        crossing = work.keep(open_pairs(members))
        members = work.keep(members.join(crossing.drop("pairs"), "bucket"))
        before, left = left, crossing.agg(F.coalesce(F.sum("pairs"), F.lit(0))).first()[0]
        before = 4 * left if before is None else before
    named = classes.select("set_key", "n_shingles", F.col("id").alias("component_id"))
    if groups is not None:
        named = (classes.join(groups.withColumnRenamed("node", "id"), "id", "left")
                 .select("set_key", "n_shingles", F.coalesce("component", "id").alias("component_id")))
    return (signed.drop("bands").join(named, ["set_key", "n_shingles"], "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
