"""Near-duplicate embeddings: cross-polytope hashing after fast Hadamard rotations, then exact cosines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.llm.components import connected_components
from riskgrid.llm.hashing import mix
from riskgrid.llm.storage import Workspace

TABLES, ROTATIONS, PROBES = 12, 2, 3
BLOCK = 256


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the row length is a power of two."""
    n, step = x.shape[1], 1
    while step < n:
        pairs = x.reshape(len(x), n // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        step *= 2
    return x / np.sqrt(n)


def rotate(x: np.ndarray, seed: int) -> np.ndarray:
    """A pseudo-random rotation: three rounds of sign flips and Hadamard transforms."""
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], size=(3, x.shape[1]))
    for flips in signs:
        x = hadamard(x * flips)
    return x


def probed_buckets(unit: np.ndarray) -> np.ndarray:
    """Bucket keys of each unit vector, ``PROBES`` per table.

    A rotation's hash is the nearest signed axis. A table joins two rotations; its
    other probes take the second nearest axis of one of them.
    """
    size = 1 << max(1, (unit.shape[1] - 1).bit_length())
    x = np.pad(unit, ((0, 0), (0, size - unit.shape[1])))
    keys = []
    for table in range(TABLES):
        near = []
        for turn in range(ROTATIONS):
            y = rotate(x, table * ROTATIONS + turn)
            order = np.argpartition(-np.abs(y), 1, axis=1)[:, :2]
            length = np.take_along_axis(y, order, axis=1)
            swap = np.abs(length[:, 0]) < np.abs(length[:, 1])
            order[swap], length[swap] = order[swap][:, ::-1], length[swap][:, ::-1]
            near.append((2 * order + (length < 0)).astype(np.uint64))
        (a, b), base = near, np.uint64(table) << np.uint64(48)
        keys += [base | a[:, i] << np.uint64(24) | b[:, j] for i, j in ((0, 0), (1, 0), (0, 1))[:PROBES]]
    return np.stack(keys, axis=1)


def as_matrix(column: pa.ListArray) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def hashed_vectors(vectors: DataFrame) -> DataFrame:
    """Adds the unit vector and the bucket keys, mixed with the label so that labels never meet."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == size))
                x = as_matrix(rows.column("embedding")).astype(float)
                x /= np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                label = mix(rows.column("group").to_numpy().view(np.uint64) + np.uint64(size))
                keys = mix(probed_buckets(x) ^ label[:, None]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), rows.column("copies"), pa.array(list(x), pa.list_(pa.float64())),
                     pa.array(list(keys), pa.list_(pa.int64()))], names=["id", "copies", "unit", "keys"])

    return vectors.mapInArrow(add, "id long, copies long, unit array<double>, keys array<long>")


def links_between(a: dict, b: dict, key: int, cosine: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the linked pairs of two blocks of one bucket. A pair counts in its first common bucket only."""
    i, j = np.nonzero(a["unit"] @ b["unit"].T >= cosine)
    if same:
        i, j = i[i < j], j[i < j]
    table = int(np.flatnonzero(a["keys"][0] == key)[0]) // PROBES
    for at in range(0, (table + 1) * PROBES, PROBES):
        mine, other = a["keys"][i, at:at + PROBES], b["keys"][j, at:at + PROBES]
        shared = (mine[:, :, None] == other[:, None, :]).any(axis=2)
        if at < table * PROBES:
            new = ~shared.any(axis=1)
        else:
            new = np.where(shared, mine, np.iinfo(np.int64).max).min(axis=1) == key
        i, j = i[new], j[new]
    return i, j


def joined(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """The smallest row reachable by links (i, j), for each of ``n`` rows."""
    root = np.arange(n)
    while True:
        before = root.copy()
        least = np.minimum(root[i], root[j])
        np.minimum.at(root, i, least)
        np.minimum.at(root, j, least)
        root = root[root]
        if (root == before).all():
            return root


def link_embeddings(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Vectors linked where their labels are equal and their cosine is at least ``cosine``.

    Takes vec_id, embedding and label; returns vec_id, n_links (other vectors
    linked directly), component_id (the smallest vec_id reachable) and kept
    (whether the row holds that id). Vectors that are null, empty, zero or hold
    null or non-finite components, and those without label, link with nothing.
    Vectors of different length never link.

    Equal vectors are reduced to one first. The others meet in the buckets of 12
    hash tables, each probed three times. A bucket is split into blocks of about
    256 vectors that are compared two by two, so no task holds a large bucket. The
    tasks return counts and a spanning set of links, never all pairs.
    """
    work = Workspace(vectors.sparkSession, "embedding-links")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                          F.col("label"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~odd
             & F.exists("embedding", lambda x: x != 0))
    classes = work.keep(rows.where(valid).groupBy("label", "embedding")
                        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    hashed = work.keep(hashed_vectors(classes.select("id", "copies", "embedding", F.xxhash64("label").alias("group"))))
    places = hashed.select("id", F.explode("keys").alias("key"))
    blocks = F.ceil(F.col("n") / BLOCK)
    shared = places.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("id", "key"), blocks)
    dealt = (places.join(shared, "key").select("id", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
             .select("id", "key", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.Table) -> pa.RecordBatch:
            ids, copies, own, low, high, keys = (rows.column(c).to_numpy() for c in ("id", "copies", "own", "low", "high", "key"))
            unit, codes = (as_matrix(rows.column(c).combine_chunks()) for c in ("unit", "keys"))
            starts = np.flatnonzero((keys[1:] != keys[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])) + 1
            left, right = [np.zeros(0, int)], [np.zeros(0, int)]
            for start, end in zip([0, *starts], [*starts, len(ids)]):
                part = np.arange(start, end)
                one, two = part[own[part] == low[start]], part[own[part] == high[start]]
                if len(one) and len(two):
                    i, j = links_between(*({"unit": unit[x], "keys": codes[x]} for x in (one, two)), keys[start], cosine,
                                         low[start] == high[start])
                    left.append(one[i])
                    right.append(two[j])
            i, j = np.concatenate(left), np.concatenate(right)
            names, row = np.unique(ids, return_inverse=True)
            i, j = row[i], row[j]
            weight = np.zeros(len(names), np.int64)
            weight[row] = copies
            n = np.bincount(i, weight[j], len(names)) + np.bincount(j, weight[i], len(names))
            linked = np.flatnonzero(n)
            return pa.RecordBatch.from_arrays([pa.array(names[linked]), pa.array(names[joined(i, j, len(names))[linked]]),
                                               pa.array(n[linked].astype(np.int64))], names=["a", "b", "n"])

        held, size = [], 0
        for batch in batches:  # sorted by key, low and high: a group may go on in the next batch
            held.append(batch)
            size += batch.num_rows
            if size >= 20_000:
                rows = pa.Table.from_batches(held)
                last = [rows.column(c)[-1].as_py() for c in ("key", "low", "high")]
                same = np.logical_and.reduce([rows.column(c).to_numpy() == x for c, x in zip(("key", "low", "high"), last)])
                cut = int(np.flatnonzero(same)[0])
                if cut:
                    yield found(rows.slice(0, cut))
                held, size = rows.slice(cut).to_batches(), rows.num_rows - cut
        if size:
            yield found(pa.Table.from_batches(held))

    found = work.keep(dealt.join(hashed, "id").repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
                      .mapInArrow(compare, "a long, b long, n long"))
    groups = work.keep(connected_components(found.select("a", "b"), work))
    linked = (classes.join(found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n")), "id", "left")
              .join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    members = F.when(valid, F.col("label"))
    return (rows.withColumn("label", members).join(linked, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
