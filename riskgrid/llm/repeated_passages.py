"""Passages that occur more than once, found with suffix arrays of the places where texts can agree.

Each window of a text has an anchor, the 32-byte string in it with the smallest
hash, so equal windows have equal anchors. Runs of windows with one anchor are the
segments that are compared. Segments that occur twice are repeated as a whole.
Different segments with one anchor may share windows, but only if they also agree in
most of the bytes around it. Suffix arrays over those that do show which windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.llm.hashing import SpanHashes, mix, text_chunks
from riskgrid.llm.storage import Workspace, only_keys
from riskgrid.llm.suffix_array import permuted_prefixes, suffix_array

GRAM = 32
VIEWS = 4
CHUNK = 1 << 18  # bytes of text hashed at once; each takes about 100 bytes of memory meanwhile
BLOCK = 600
SEPARATOR = 0xFF  # no byte of UTF-8
SPANS = "array<struct<first:long,last:long>>"


def anchors(grams: np.ndarray, reach: int) -> np.ndarray:
    """Position of the smallest of each ``reach`` neighbouring hashes, the leftmost of equal ones."""
    low = np.uint64((1 << 32) - 1)
    keyed = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    rows = np.full(-(-len(keyed) // reach) * reach, np.iinfo(np.uint64).max)
    rows[:len(keyed)] = keyed
    rows = rows.reshape(-1, reach)
    to_end = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(rows, axis=1).ravel()
    count = len(keyed) - reach + 1
    return (np.minimum(to_end[:count], from_start[reach - 1:reach - 1 + count]) & low).astype(np.int64)


def views(spans: SpanHashes, anchor: np.ndarray, start: np.ndarray, end: np.ndarray, size: int) -> pa.Array:
    """Hashes of ``VIEWS`` stretches around the anchor of each segment, null where the segment is too short.

    A window holds its anchor at some offset. The offsets are split into ranges, and all
    windows with an offset in one range cover the same stretch around the anchor. So
    segments that share a window have an equal view.
    """
    reach, found = size - GRAM, []
    for least, most in ((reach * k // VIEWS, reach * (k + 1) // VIEWS) for k in range(VIEWS)):
        first, last = anchor - least, anchor + GRAM + reach - most
        inside = (first >= start) & (last <= end)
        hashes = spans.of(np.where(inside, first, 0), np.where(inside, last, 0))
        found.append(np.ma.array((hashes >> np.uint64(32)).astype(np.uint32).view(np.int32), mask=~inside))
    table = np.ma.stack(found, axis=1)
    flat = pa.array(table.data.ravel(), mask=np.ma.getmaskarray(table).ravel())
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, VIEWS, dtype=np.int32)), flat)


def segments(texts: DataFrame, size: int) -> DataFrame:
    """(row, start, n, anchor, content, views): runs of ``n`` windows of ``size`` bytes that have one anchor."""
    schema = pa.schema([("row", pa.int64()), ("start", pa.int64()), ("n", pa.int32()), ("anchor", pa.int64()), ("content", pa.int64()),
                        ("views", pa.list_(pa.int32()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_chunks(batch, size=CHUNK):
                if len(data) < size:
                    continue
                spans = SpanHashes(data)
                grams = spans.windows(GRAM)
                anchor = anchors(grams, size - GRAM + 1)
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(anchor)]
                at = np.flatnonzero(np.arange(len(anchor)) + size <= bounds[text + 1])
                if not len(at):
                    continue
                new = (np.diff(anchor[at]) != 0) | (np.diff(at) != 1) | (np.diff(text[at]) != 0)
                first = np.concatenate([[0], np.flatnonzero(new) + 1])
                start, last = at[first], at[np.append(first[1:], len(at)) - 1]
                ids = rows.column("row").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[text[start]]), pa.array(start - bounds[text[start]]), pa.array((last - start + 1).astype(np.int32)),
                     pa.array(grams[anchor[start]].view(np.int64)), pa.array(spans.of(start, last + size).view(np.int64)),
                     views(spans, anchor[start], start, last + size, size)], schema=schema)

    return texts.select("row", "text").mapInArrow(cut, "row long, start long, n int, anchor long, content long, views array<int>")


def with_partner(classes: DataFrame) -> DataFrame:
    """The (anchor, content) of ``classes`` that have a view in common with another one of their anchor."""
    several = classes.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    seen = (classes.join(several, "anchor").select("anchor", "content", F.posexplode("views").alias("view", "value"))
            .where("value is not null"))
    common = seen.groupBy("anchor", "view", "value").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return seen.join(common, ["anchor", "view", "value"]).select("anchor", "content").distinct()


def repeated_windows(parts: list[bytes], size: int) -> list[np.ndarray]:
    """For each byte string, which of its windows of ``size`` bytes occur at another place in any of them."""
    data = np.frombuffer(b"".join(part + bytes([SEPARATOR]) for part in parts), dtype=np.uint8)
    text = np.append(data.astype(np.int64) + 1, 0)
    before, shared = permuted_prefixes(text, suffix_array(text))
    long = np.flatnonzero(shared >= size)
    found = np.zeros(len(text), dtype=bool)
    found[long] = found[before[long]] = True
    starts = np.cumsum([0, *(len(part) + 1 for part in parts)])
    return [found[start:start + len(part) - size + 1] for start, part in zip(starts, parts)]


def runs(found: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]]).astype(np.int8)))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]


def partly_repeated(pieces: DataFrame, size: int) -> DataFrame:
    """(anchor, content, spans) for ``pieces`` with bytes, dealt and sorted by anchor, low and high."""
    kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    group = ("anchor", "low", "high")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.Table) -> pa.RecordBatch:
            # A segment dealt to several of these groups must not meet itself.
            keys = np.stack([rows.column("anchor").to_numpy(), rows.column("content").to_numpy()])
            rows = rows.take(np.unique(keys, axis=1, return_index=True)[1])
            spans = [runs(x) for x in repeated_windows(rows.column("bytes").to_pylist(), size)]
            return pa.RecordBatch.from_arrays([rows.column("anchor").combine_chunks(), rows.column("content").combine_chunks(),
                                               pa.array(spans, kind)], names=["anchor", "content", "spans"])

        held, count = [], 0
        for batch in batches:
            for part in (batch.slice(at, BLOCK) for at in range(0, batch.num_rows, BLOCK)):
                held.append(part)
                count += part.num_rows
                if count >= BLOCK:  # the last group may go on in the next batch
                    rows = pa.Table.from_batches(held)
                    same = np.logical_and.reduce([rows.column(c).to_numpy() == rows.column(c)[-1].as_py() for c in group])
                    whole = int(np.flatnonzero(same)[0])
                    if whole:
                        yield found(rows.slice(0, whole))
                    held, count = rows.slice(whole).to_batches(), rows.num_rows - whole
        if count:
            yield found(pa.Table.from_batches(held))

    return pieces.mapInArrow(compare, f"anchor long, content long, spans {SPANS}")


def cut_spans(docs: DataFrame, size: int) -> DataFrame:
    """Adds ``kept`` (the bytes left), ``n_removed`` and ``n_spans`` to (doc_id, text, spans of window starts)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, count = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data = (text.as_py() or "").encode()
                at, left, gone, n = 0, [], 0, 0
                for start, end in sorted((span["first"], span["last"] + size) for span in spans or ()):
                    if start > at or not n:
                        left.append(data[at:start])
                        at, n = start, n + 1
                    gone += max(0, end - at)
                    at = max(at, end)
                kept.append(b"".join([*left, data[at:]]))
                removed.append(gone)
                count.append(n)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                              pa.array(count, pa.int64())], names=["doc_id", "kept", "n_removed", "n_spans"])

    return docs.mapInArrow(cut, "doc_id long, kept binary, n_removed long, n_spans long")


def remove_repeated_passages(docs: DataFrame, size: int = 400) -> DataFrame:
    """(doc_id, kept, n_removed, n_spans): each text's UTF-8 bytes without those that repeat.

    A byte goes if it lies in a string of ``size`` bytes that starts anywhere else
    too, in the same text or another, also if the two places overlap. Every
    occurrence goes, the first included. Null texts count as empty. Repeated rows
    are copies of one another, so their long passages go.

    Segments that share a very common anchor are compared in blocks of about 600,
    two by two, so no task holds all of them.
    """
    work = Workspace(docs.sparkSession, "repeated-passages")
    row = F.xxhash64("doc_id", "text")
    texts = docs.select(row.alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    places = work.keep(segments(texts.where(F.length("text") * 4 >= size), size))
    classes = work.keep(places.groupBy("anchor", "content", "n").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "start", "views")).alias("place")))
    partners = work.keep(with_partner(classes.select("anchor", "content", "place.views")))
    shared = partners.groupBy("anchor").agg(F.count("*").alias("classes"))
    blocks = F.ceil(F.col("classes") / BLOCK)
    mixed = (classes.join(partners, ["anchor", "content"]).join(shared, "anchor").withColumn("own", F.pmod(F.xxhash64("content"), blocks))
             .select("anchor", "content", "n", "place.row", "place.start", "own", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
             .select("anchor", "content", "n", "row", "start", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    mixed = work.keep(mixed)
    sources = only_keys(texts, mixed.select("row").distinct(), "row").select("row", "text").dropDuplicates(["row"])
    piece = F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, F.col("n") + (size - 1))
    pieces = mixed.join(sources, "row").select("anchor", "low", "high", "content", piece.alias("bytes"))
    partly = partly_repeated(pieces.repartition("anchor", "low", "high").sortWithinPartitions("anchor", "low", "high"), size)
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.col("n") - 1).cast("long").alias("last")))
    marks = work.keep(partly.where(F.size("spans") > 0).unionByName(
        classes.where("copies > 1").select("anchor", "content", whole.alias("spans"))))
    marks = work.keep(marks.groupBy("anchor", "content").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    moved = F.transform("spans", lambda x: F.struct((x["first"] + F.col("start")).alias("first"), (x["last"] + F.col("start")).alias("last")))
    spans = (places.select("row", "start", "anchor", "content").distinct().join(marks, ["anchor", "content"])
             .select("row", moved.alias("spans")).groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    return cut_spans(texts.join(spans, "row", "left").select("doc_id", "text", "spans"), size)
