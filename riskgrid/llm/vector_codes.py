"""Short codes for vectors: each of several parts becomes the number of its nearest codebook entry.

The nearest entry is found by Orchard's search. Every entry has a list of the others,
nearest first. From some entry, its list is followed until one lies closer to the
vector; the search goes on in that one's list. It ends where the list goes beyond
twice the distance reached, since by the triangle inequality nothing closer follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.llm.storage import Workspace

SCALE = 256
LARGEST = 1 << 19  # components stay below this, so that squared distances fit 64 bits


class Codebook:
    """The entries of one part, and for each the others in order of distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.gaps = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self.lists = np.argsort(self.gaps, axis=1, kind="stable")

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of and squared distance to each point's nearest entry; of equal ones, the lowest index.

        All points are searched side by side: each step looks at one entry of every
        unfinished point's present list.
        """
        size = len(self.entries)
        best = np.zeros(len(points), dtype=np.int64)
        distance = ((points - self.entries[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(points), size), dtype=bool)
        visited[:, 0] = True
        place = np.zeros(len(points), dtype=np.int64)
        left = np.arange(len(points))
        while len(left):
            now = best[left]
            entry = self.lists[now, place[left]]
            near = self.gaps[now, entry] <= 4 * distance[left]
            left, entry = left[near], entry[near]
            place[left] += 1
            new = ~visited[left, entry]
            point, entry = left[new], entry[new]
            visited[point, entry] = True
            found = ((points[point] - self.entries[entry]) ** 2).sum(axis=1)
            better = (found < distance[point]) | (found == distance[point]) & (entry < best[point])
            point = point[better]
            best[point], distance[point], place[point] = entry[better], found[better], 0
            left = left[place[left] < size]
        return best, distance


def whole_numbers(column: pa.Array, width: int) -> np.ndarray:
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(values) and np.abs(values).max() > LARGEST * SCALE:
        raise ValueError(f"vector components must lie between -{LARGEST} and {LARGEST}")
    return values.astype(np.int64).reshape(-1, width)


def refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with each entry replaced by the mean, rounded down, of the vector parts nearest to it.

    Every task adds up its own parts; what reaches the driver is as small as the codebooks.
    """
    parts, size, width = books.shape
    schema = pa.schema([("cell", pa.int32()), ("total", pa.int64()), ("n", pa.int64())])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [Codebook(entries) for entries in books]
        totals, counts = np.zeros(books.shape, dtype=np.int64), np.zeros((parts, size), dtype=np.int64)
        for batch in batches:
            rows = whole_numbers(batch.column("embedding"), parts * width).reshape(-1, parts, width)
            for part in range(parts):
                code, _ = search[part].nearest(rows[:, part])
                np.add.at(totals[part], code, rows[:, part])
                counts[part] += np.bincount(code, minlength=size)
        cells = np.arange(totals.size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals.ravel()), pa.array(np.repeat(counts.ravel(), width))],
                                         schema=schema)

    sums = (vectors.select("embedding").mapInArrow(add_up, "cell int, total long, n long")
            .groupBy("cell").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect())
    new = books.copy().ravel()
    for row in sums:
        new[row.cell] = row.total // row.n
    return new.reshape(books.shape)


def compress_vectors(vectors: DataFrame, parts: int = 16, size: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of ``vectors`` (vec_id, embedding, label), and the codebooks.

    Components are multiplied by 256 and rounded down. The codebooks have ``size``
    entries for each of ``parts`` equal stretches of the vector: at first those of the
    smallest vec_ids, then refined in ``rounds`` passes over all vectors. ``code`` has
    two hex digits a part; ``error`` is the squared distance between a vector and its
    entries. With fewer vectors than ``size`` there are as many entries as vectors.

    Left out are vectors that are null, hold null or non-finite components, or differ
    in length from the first. Repeated rows are coded alike. Without any vector, the
    result is empty.
    """
    if not 1 <= size <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.select("vec_id", "embedding", "label").where(F.col("embedding").isNotNull() & finite)
    first = vectors.orderBy("vec_id", "embedding").limit(1).first()
    length = len(first.embedding) if first else parts
    if length % parts or not length:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    vectors = vectors.where(F.size("embedding") == length)
    start = [r.embedding for r in vectors.orderBy("vec_id", "embedding").select("embedding").limit(size).collect()]
    books = np.floor(np.array(start, dtype=np.float64).reshape(-1, parts, length // parts) * SCALE).astype(np.int64).swapaxes(0, 1)
    for _ in range(rounds if start else 0):
        books = refined(vectors, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [Codebook(entries) for entries in books]
        for batch in batches:
            rows = whole_numbers(batch.column("embedding"), length).reshape(len(batch), parts, -1)
            found = [search[part].nearest(rows[:, part]) for part in range(parts)]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([code.tobytes().hex() for code in codes], pa.string()),
                 pa.array(sum(distance for _, distance in found), pa.int64())], names=["vec_id", "label", "code", "error"])

    kind = {f.name: f.dataType.simpleString() for f in vectors.schema}
    codes = vectors.mapInArrow(encode, f"vec_id {kind['vec_id']}, label {kind['label']}, code string, error long")
    return Workspace(vectors.sparkSession, "vector-codes").keep(codes), books
