"""Near-duplicate lines across documents, by an exact set-similarity join.

A line is the set of its words, or of longer shingles. Two sets that share 80 % of their union
must share one of the rarest few of each (the prefix), and have similar sizes. So lines
meet in the lists of rare shingles only, where sketches of the whole sets tell which
may be similar, and those are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.llm.hashing import LOWER_CASE, SpanHashes, mix, text_chunks, word_bounds
from riskgrid.llm.storage import Workspace

CELL_BITS = 18
CELLS = 1 << CELL_BITS
NEWLINE = 10
BUCKETS = 1024
TOGETHER = 200_000  # entries compared at once
MOST_HITS = 16
FEW_DOCS = 1_000_000

# A line in the list of one shingle. Every shingle of its set flips one of the 128 bits in
# ``low`` and ``high``, so two sets differ in at least as many shingles as bits.
ENTRY = np.dtype([("shingle", "u4"), ("size", "u4"), ("line", "i4"), ("doc_id", "i8"), ("doc", "i8"), ("key", "u8"),
                  ("low", "u8"), ("high", "u8"), ("rarest", "?"), ("wanted", "?")])


def line_shingles(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and line of each run of ``width`` words within a line; fewer words make one run. Lines are counted over all texts in ``data``."""
    starts, ends = word_bounds(data, bounds)
    words = SpanHashes(LOWER_CASE[data]).of(starts, ends)
    line = np.searchsorted(line_breaks(data, bounds), starts, side="right")
    size = max(0, len(words) - width + 1)
    shingles = np.full(size, width, dtype=np.uint64)
    for k in range(width if size else 0):
        shingles = mix(shingles * np.uint64(0x9E3779B97F4A7C15) + words[k:k + size])
    within = line[:size] == line[len(line) - size:]
    first = np.flatnonzero(np.diff(line, prepend=-1))
    count = np.diff(np.append(first, len(line)))
    first, count = first[count < width], count[count < width]
    short = count.astype(np.uint64)
    for k in range(width - 1):
        more = count > k
        short[more] = mix(short[more] * np.uint64(0x9E3779B97F4A7C15) + words[first[more] + k])
    return np.concatenate([shingles[within], short]), np.concatenate([line[:size][within], line[first]])


def line_breaks(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where each line after the first begins; a new text begins a line too."""
    return np.sort(np.concatenate([np.flatnonzero(data == NEWLINE) + 1, bounds[1:-1]]))


def shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How often shingles occur in all texts, in ``CELLS`` cells by hash: a table of fixed size for any corpus."""
    schema = pa.schema([("cell", pa.int32()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, dtype=np.int64)
        for batch in batches:
            for _, data, bounds in text_chunks(batch):
                shingles, _ = line_shingles(data, bounds, width)
                total += np.bincount(cell_of(shingles), minlength=CELLS)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(total[cells])], schema=schema)

    found = docs.select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CELLS, dtype=np.float32)
    counts[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return counts


def cell_ranks(rarity: np.ndarray) -> np.ndarray:
    """The place of each cell in the order of how often its shingles occur."""
    ranks = np.empty(len(rarity), dtype=np.uint64)
    ranks[np.argsort(rarity, kind="stable")] = np.arange(len(rarity), dtype=np.uint64)
    return ranks


def order_within_lines(line: np.ndarray, number: np.ndarray, kind: str | None = None) -> np.ndarray:
    """What sorts 64-bit numbers by line, then by number; equal ones keep their order if ``kind`` is "stable".

    Line and upper bits of the number fit in one key, which sorts much faster than two.
    Both are sorted in full only if numbers of one line differ in the lowest bits alone.
    """
    bits = max(1, int(line.max(initial=0)).bit_length())
    key = line.astype(np.uint64) << np.uint64(64 - bits) | number >> np.uint64(bits)
    order = np.argsort(key, kind=kind)
    key, number_in_order = key[order], number[order]
    if ((key[1:] == key[:-1]) & (number_in_order[1:] != number_in_order[:-1])).any():
        return np.lexsort((number, line))
    return order


def cell_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def line_sets(data: np.ndarray, bounds: np.ndarray, width: int, ranks: np.ndarray, cells: np.ndarray | None = None
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of the lines, rarest first within each; where each line's begin; and each line's number.

    ``cells`` marks cells of shingles; lines without a shingle in one of them are left out.
    """
    words, line = line_shingles(data, bounds, width)
    if cells is not None and len(line):
        near = np.zeros(int(line.max()) + 1, dtype=bool)
        near[line[cells[cell_of(words)]]] = True
        words, line = words[near[line]], line[near[line]]
    below = np.uint64(64 - CELL_BITS)
    order = order_within_lines(line, ranks[cell_of(words)] << below | words & ((np.uint64(1) << below) - np.uint64(1)))
    words, line = words[order], line[order]
    new = np.ones(len(words), dtype=bool)
    new[1:] = (words[1:] != words[:-1]) | (line[1:] != line[:-1])
    words, line = words[new], line[new]
    first = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]])) if len(line) else np.zeros(0, np.int64)
    return words, first, line[first]


def places(data: np.ndarray, bounds: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of each line, and the line's number in it."""
    breaks = line_breaks(data, bounds)
    row = np.searchsorted(bounds, np.concatenate([[0], breaks])[at], side="right") - 1
    return row, at - np.searchsorted(breaks, bounds[row], side="right")


def chosen_lines(rows: pa.RecordBatch, row: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Which lines are in the column ``chosen`` of their text's row."""
    lists = rows.column("chosen")
    of = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return np.isin(row.astype(np.int64) << 32 | line, of << 32 | lists.flatten().to_numpy())


def apart(rows: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lines in the column ``chosen`` as texts of their own: row and number of each, their bytes, and each one's bounds."""
    lists = rows.column("chosen")
    row, line = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)), lists.flatten().to_numpy()
    breaks = line_breaks(data, bounds)
    edges = np.concatenate([[0], breaks, [len(data)]])
    at = np.searchsorted(breaks, bounds[row], side="right") + line
    parts = [data[start:end] for start, end in zip(edges[at], edges[at + 1])]
    return row, line, np.concatenate([data[:0], *parts]), np.cumsum([0, *map(len, parts)])


def full_sets(docs: DataFrame, rarity: np.ndarray, width: int) -> DataFrame:
    """(doc, line, shingles) of the ``chosen`` lines of each text."""
    schema = pa.schema([("doc", pa.int64()), ("line", pa.int32()), ("shingles", pa.list_(pa.int64()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = cell_ranks(rarity)
        for batch in batches:
            for rows, data, bounds in text_chunks(batch):
                row, line, data, bounds = apart(rows, data, bounds)
                words, first, at = line_sets(data, bounds, width, ranks)
                of, _ = places(data, bounds, at)
                sets = pa.ListArray.from_arrays(pa.array(np.append(first, len(words)).astype(np.int32)), pa.array(words.view(np.int64)))
                yield pa.RecordBatch.from_arrays([rows.column("doc").take(pa.array(row[of])), pa.array(line[of], pa.int32()), sets], schema=schema)

    return docs.select("doc", "text", "chosen").mapInArrow(read, "doc long, line int, shingles array<long>")


def prefix_cells(sets: DataFrame, percent: int) -> np.ndarray:
    """Marks the cells of all shingles in the prefixes of ``sets``: a table of fixed size for any number of lines."""
    prefix = F.slice("shingles", 1, F.floor((100 - percent) * F.size("shingles") / 100).cast("int") + 1)
    cell = F.shiftrightunsigned("shingle", 64 - CELL_BITS)
    found = sets.select(F.explode(prefix).alias("shingle")).select(cell.alias("cell")).distinct().toArrow()
    cells = np.zeros(CELLS, dtype=bool)
    cells[found.column("cell").to_numpy()] = True
    return cells


def listed_lines(docs: DataFrame, rarity: np.ndarray, percent: int, width: int, cells: np.ndarray | None = None) -> DataFrame:
    """(bucket, entries): each line with a word, as an ``ENTRY`` in the list of every shingle of its prefix.

    A bucket holds whole lists. Shingles that occur only once lead nowhere and are left
    out. Of lines with the same set that are read together only the earliest is listed;
    the others have one entry of size 0 in any bucket. If there is a column ``chosen``,
    only the lines in it are marked as wanted. ``cells`` marks the cells of the shingles
    whose lists are needed; without it all are.
    """
    schema = pa.schema([("bucket", pa.int32()), ("entries", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = cell_ranks(rarity)
        useful = rarity > 1 if cells is None else (rarity > 1) & cells
        for batch in batches:
            for rows, data, bounds in text_chunks(batch):
                words, first, at = line_sets(data, bounds, width, ranks, cells)
                if not len(words):
                    continue
                size = np.diff(np.append(first, len(words)))
                lines = np.zeros(len(first), dtype=ENTRY)
                row, lines["line"] = places(data, bounds, at)
                lines["doc"] = rows.column("doc").to_numpy()[row]
                lines["doc_id"] = rows.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()[row]
                lines["size"] = size
                lines["key"] = mix(np.add.reduceat(mix(words), first) ^ np.bitwise_xor.reduceat(words, first))
                bit, upper = np.uint64(1) << (words & np.uint64(63)), (words & np.uint64(64)) > 0
                for half, side in (("low", ~upper), ("high", upper)):
                    lines[half] = np.bitwise_xor.reduceat(np.where(side, bit, np.uint64(0)), first)
                lines["wanted"] = chosen_lines(rows, row, lines["line"]) if "chosen" in rows.schema.names else True
                order = np.lexsort((lines["line"], lines["doc"], lines["doc_id"], lines["key"]))
                copy = np.zeros(len(lines), dtype=bool)
                copy[order] = later_copies(lines[order], "key")
                prefix = np.where(copy, 1, size - -(-percent * size // 100) + 1)
                place = np.arange(len(words)) - np.repeat(first, size)
                kept = np.flatnonzero((place < np.repeat(prefix, size)) & useful[cell_of(words)])
                lines["size"][copy] = 0
                entries = lines[np.repeat(np.arange(len(lines)), size)[kept]]
                entries["shingle"] = (words[kept] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                entries["rarest"] = place[kept] == 0
                bucket = np.where(entries["size"] > 0, entries["shingle"], entries["doc"].view(np.uint64)) % np.uint64(BUCKETS)
                order = np.argsort(bucket.astype(np.uint16), kind="stable")
                bucket, begins = np.unique(bucket[order], return_index=True)
                offsets = np.append(begins, len(order)) * ENTRY.itemsize
                packed = pa.Array.from_buffers(pa.binary(), len(bucket), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(entries[order].tobytes())])
                yield pa.RecordBatch.from_arrays([pa.array(bucket.astype(np.int32)), packed], schema=schema)

    names = [c for c in ("doc", "doc_id", "text", "chosen") if c in docs.columns]
    return docs.select(*names).mapInArrow(read, "bucket int, entries binary")


def repeated(numbers: np.ndarray) -> np.ndarray:
    """Which of the numbers occur more than once."""
    numbers = np.ascontiguousarray(numbers)
    order = np.argsort(numbers)
    same = np.concatenate([[False], numbers[order[1:]] == numbers[order[:-1]], [False]])
    found = np.zeros(len(numbers), dtype=bool)
    found[order] = (same[1:] | same[:-1])[:len(numbers)]
    return found


def later_copies(rows: np.ndarray, *names: str) -> np.ndarray:
    """Which of the sorted ``rows`` agree in ``names`` with the row before, but come from another line."""
    again = np.zeros(len(rows), dtype=bool)
    again[1:] = np.logical_and.reduce([rows[name][1:] == rows[name][:-1] for name in names])
    first = np.maximum.accumulate(np.where(again, 0, np.arange(len(rows))))
    return again & ((rows["doc"] != rows["doc"][first]) | (rows["line"] != rows["line"][first]))


def candidates(rows: np.ndarray, percent: int, every: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers (a, b) of lines in one list that may be similar, a before b, and whether b stopped looking there.

    ``rows`` are sorted by shingle and place. All lists are gone through side by side:
    each turn sets the next member of every list against the members after it. A row
    stops at a candidate that is well within the limits, or, once there are many pairs for
    the number of rows, at its ``MOST_HITS``-th, unless ``every`` is set.
    """
    size, low, high = rows["size"].astype(np.int64), rows["low"].copy(), rows["high"].copy()
    begins = np.flatnonzero(np.concatenate([[True], rows["shingle"][1:] != rows["shingle"][:-1]]))
    start = np.repeat(begins, np.diff(np.append(begins, len(size))))
    left, turn, total, hits = np.flatnonzero(rows["wanted"]), 0, 0, np.zeros(len(size), dtype=np.int32)
    found = [(left[:0], left[:0], np.zeros(0, dtype=bool))]
    while True:
        left = left[start[left] + turn < left]
        if not len(left):
            return tuple(np.concatenate(side) for side in zip(*found))
        a = start[left] + turn
        bits = (np.bitwise_count(low[a] ^ low[left]) + np.bitwise_count(high[a] ^ high[left])).astype(np.int64)
        room = (100 - percent) * (size[a] + size[left]) - (100 + percent) * bits
        hit = np.flatnonzero((room >= 0) & (100 * np.minimum(size[a], size[left]) >= percent * np.maximum(size[a], size[left])))
        turn += 1
        if len(hit):
            b = left[hit]
            hits[b] += 1
            sure = room[hit] >= (100 + percent) * (bits[hit] + 2)  # the sketches hide few differences, not half of them
            total += len(hit)
            done = (sure | ((hits[b] >= MOST_HITS) & (50 * total > len(rows)))) & (not every)
            found.append((a[hit], b, done))
            left = np.delete(left, hit[done])


def candidate_pairs(lists: DataFrame, percent: int, every: bool = False) -> DataFrame:
    """(doc, line, a_doc, a_line, stopped): lines and earlier ones that may be similar; a_doc is null if an earlier one has the same set."""
    schema = pa.schema([("doc", pa.int64()), ("line", pa.int32()), ("a_doc", pa.int64()), ("a_line", pa.int32()), ("stopped", pa.bool_())])

    def pairs(held: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate(held)
        copies, rows = rows[rows["size"] == 0], rows[(rows["size"] > 0) & repeated(rows["shingle"])]
        rows = rows[np.lexsort((rows["line"], rows["doc"], rows["doc_id"], rows["shingle"]))]
        order = order_within_lines(rows["shingle"], rows["key"], "stable")
        again = np.zeros(len(rows), dtype=bool)
        by_set = rows[order]
        again[order[1:]] = (by_set["key"][1:] == by_set["key"][:-1]) & (by_set["shingle"][1:] == by_set["shingle"][:-1])
        copy = np.zeros(len(rows), dtype=bool)
        copy[order] = later_copies(by_set, "shingle", "key")
        copies = np.concatenate([copies, rows[copy & rows["rarest"]]])
        rows = rows[~again]
        a, b, stopped = candidates(rows, percent, every) if len(rows) else (np.zeros(0, int), np.zeros(0, int), np.zeros(0, bool))
        none = len(copies)
        later = np.concatenate([copies[["doc", "line"]], rows[["doc", "line"]][b]])
        known = np.arange(len(later)) < none
        return pa.RecordBatch.from_arrays(
            [pa.array(later["doc"].copy()), pa.array(later["line"].copy()),
             pa.array(np.concatenate([np.zeros(none, np.int64), rows["doc"][a]]), mask=known),
             pa.array(np.concatenate([np.zeros(none, np.int32), rows["line"][a]]), mask=known),
             pa.array(np.concatenate([np.zeros(none, bool), stopped]))], schema=schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, last = [], 0, None
        for batch in batches:
            bucket, entries = batch.column("bucket").to_numpy(), batch.column("entries")
            offsets = np.frombuffer(entries.buffers()[1], dtype=np.int32)[entries.offset:entries.offset + len(entries) + 1]
            cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(bucket)] if len(bucket) else []
            for start, end in zip(cuts, cuts[1:]):
                if count >= TOGETHER and bucket[start] != last:
                    yield pairs(held)
                    held, count = [], 0
                held.append(np.frombuffer(entries.buffers()[2], dtype=np.uint8)[offsets[start]:offsets[end]].view(ENTRY))
                count, last = count + len(held[-1]), bucket[start]
        if held:
            yield pairs(held)

    return (lists.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(compare, "doc long, line int, a_doc long, a_line int, stopped boolean"))


def with_chosen(texts: DataFrame, lines: DataFrame, work: Workspace, how: str) -> DataFrame:
    """``texts`` with the numbers of their ``lines`` (doc, line) as ``chosen``."""
    chosen = work.keep(lines.groupBy("doc").agg(F.collect_set("line").alias("chosen")))
    return texts.join(F.broadcast(chosen) if chosen.count() <= FEW_DOCS else chosen, "doc", how)


def compared_sets(pairs: DataFrame, texts: DataFrame, rarity: np.ndarray, width: int, work: Workspace) -> DataFrame:
    """(doc, line, shingles) of all lines in ``pairs``."""
    involved = pairs.select("doc", "line").unionByName(pairs.select(F.col("a_doc").alias("doc"), F.col("a_line").alias("line")))
    return work.keep(full_sets(with_chosen(texts, involved, work, "inner"), rarity, width).dropDuplicates(["doc", "line"]))


def similar_lines(pairs: DataFrame, sets: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """The (doc, line) of ``pairs`` whose full set reaches ``percent`` with that of a_doc and a_line."""
    earlier = sets.select(F.col("doc").alias("a_doc"), F.col("line").alias("a_line"), F.col("shingles").alias("a_set"))
    shared, both = F.size(F.array_intersect("a_set", "shingles")), F.size("a_set") + F.size("shingles")
    return work.keep(pairs.join(earlier, ["a_doc", "a_line"]).join(sets, ["doc", "line"])
                     .where(100 * shared >= percent * (both - shared)).select("doc", "line").distinct())


def repeated_lines(texts: DataFrame, percent: int, width: int, work: Workspace) -> DataFrame:
    """The (doc, line) of all lines that resemble an earlier one."""
    rarity = shingle_counts(texts, width)
    found = work.keep(candidate_pairs(listed_lines(texts, rarity, percent, width), percent))
    pairs = found.where("a_doc is not null").groupBy("doc", "line", "a_doc", "a_line").agg(F.max("stopped").alias("stopped"))
    sets = compared_sets(pairs, texts, rarity, width, work)
    similar = similar_lines(pairs, sets, percent, work)
    repeated = found.where("a_doc is null").select("doc", "line").unionByName(similar)
    # lines that stopped at candidates which were not similar look at all others in their lists
    left = work.keep(pairs.where("stopped").select("doc", "line").distinct().join(similar, ["doc", "line"], "left_anti"))
    if not left.isEmpty():
        cells = prefix_cells(sets.join(left, ["doc", "line"], "left_semi"), percent)
        lists = listed_lines(with_chosen(texts, left, work, "left"), rarity, percent, width, cells)
        more = work.keep(candidate_pairs(lists, percent, every=True).where("a_doc is not null").drop("stopped").distinct())
        repeated = repeated.unionByName(similar_lines(more, compared_sets(more, texts, rarity, width, work), percent, work))
    return repeated


def remove_repeated_lines(docs: DataFrame, percent: int = 80, width: int = 1) -> DataFrame:
    """``docs`` without the lines that resemble an earlier line, and with their number as ``n_removed``.

    Lines come in order of doc_id, then of their place in the text. A line goes if
    an earlier one, in the same text or another, shares at least ``percent`` of
    their distinct words (split at white space, A-Z in lower case), or of their
    shingles of ``width`` words. The words of a line shorter than ``width`` make one
    shingle, so it goes if an earlier line has the same words. Lines without words stay. Every row stays, if need be with an empty text; null texts stay null.
    Rows that repeat both doc_id and text count as one and are treated alike. An
    input column n_removed is replaced.

    In the list of each rare shingle, a line looks for the first earlier line that is very
    likely similar, so a line with very many near copies takes one comparison for each.
    Only lines that such candidates mislead are compared with all earlier ones in their lists.
    """
    work = Workspace(docs.sparkSession, "line-dedup")
    row_key = F.xxhash64("doc_id", "text")
    texts = docs.where(F.col("text").isNotNull()).select(row_key.alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    removed = (repeated_lines(texts, percent, width, work).groupBy(F.col("doc").alias("line_doc"))
               .agg(F.collect_set("line").alias("lines")))
    removed = removed.select(F.struct("line_doc", "lines").alias("lines of this row to remove"))
    gone = F.col("lines of this row to remove")
    rest = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains(gone.lines, at))
    return (docs.drop("n_removed").join(removed, row_key == gone.line_doc, "left")
            .withColumn("text", F.when(gone.isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")))
            .withColumn("n_removed", F.coalesce(F.size(gone.lines), F.lit(0)))
            .drop("lines of this row to remove"))
