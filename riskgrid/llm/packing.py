"""Tokenise documents and pack them into fixed-length training sequences."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgrid.llm.storage import Workspace

# A single space between two other characters always starts a new piece of the
# byte-level split, so the words on its two sides can be encoded on their own.
WORD_START = re.compile(r"(?<=\S) (?=\S)")
RUN_WITH_SPACE = re.compile(r" \s|[^\S ] ")
CACHED_BYTES = 16 << 20
SHARD_BYTES = 32 << 20


class WordEncoder:
    """Encodes texts with a byte-level tokenizer file, remembering the ids of words seen.

    The memory is emptied when words and ids take ``CACHED_BYTES``, so it stays
    bounded on any corpus. New words are encoded together, as one text with a
    space before each word; every word then starts at the tokens that begin with
    a space.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.spaced[[number for token, number in vocabulary.items() if token.startswith("\u0120")]] = True
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, dtype="<u4")
                for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        groups = [words[at:at + 200] for at in range(0, len(words), 200)]
        for group, ids in zip(groups, self.ids([" " + " ".join(group) for group in groups])):
            starts = np.flatnonzero(self.spaced[ids]) * 4
            if len(starts) == len(group):
                data = ids.tobytes()
                ends = [*starts[1:].tolist(), len(data)]
                self.known.update(zip(group, map(data.__getitem__, map(slice, starts.tolist(), ends))))
            else:  # a word with spaces inside
                self.known.update(zip(group, (found.tobytes() for found in self.ids([" " + word for word in group]))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [WORD_START.split(text) if RUN_WITH_SPACE.search(text) else text.split(" ") for text in texts]
        first = self.ids([words.pop(0) for words in split])
        if self.known_bytes > CACHED_BYTES:
            self.known.clear()
            self.known_bytes = 0
        new = list(set().union(*split).difference(self.known))
        self.learn(new)
        self.known_bytes += sum(len(word) + len(self.known[word]) for word in new)
        return [start.tobytes() + b"".join(map(self.known.__getitem__, words)) for start, words in zip(first, split)]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker and tokenizer file."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``length``.

    Each document's ids are followed by ``end_id``. A longer document is cut so
    that only its first piece may be shorter. Returns doc_id, piece, start,
    length and ids (binary, little-endian unsigned 32-bit). Null texts count as
    empty and give one piece that holds only ``end_id``; repeated rows each give
    their own pieces. The tokenizer file must be readable on every executor.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                texts = [text or "" for text in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts)):
                    ids += end
                    total = len(ids) // 4
                    starts = [0, *range((total - 1) % length + 1, total, length)]
                    for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], total])):
                        rows.append((doc_id, piece, start, stop - start, ids[4 * start:4 * stop]))
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field
                                                  in zip(zip(*rows), schema)], schema=schema)

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary"))


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item.

    Each bin takes the longest item left, then again and again the longest one
    that fits. If a gap remains, the bin's shortest item is exchanged for the
    two unpacked items that fill the widened gap best, when they fill it better.
    """
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1)
    ends = np.cumsum(left)
    sizes = np.arange(capacity + 1)

    def longest_fitting() -> np.ndarray:
        return np.maximum.accumulate(np.where(left > 0, sizes, 0))

    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    fitting, number = longest_fitting(), 0
    while fitting[capacity]:
        held, gap = [], capacity
        while size := int(fitting[gap]):
            held.append(size)
            gap -= size
            left[size] -= 1
            if not left[size]:
                fitting = longest_fitting()
        if gap and len(held) > 1:
            room = gap + held[-1]
            second = fitting[room - sizes[:room]]
            pair = np.where((left[:room] > 0) & (second > 0), sizes[:room] + second, 0)
            alone = (second == sizes[:room]) & (left[:room] == 1)
            pair[alone] = 0
            first = int(pair.argmax())
            if pair[first] > held[-1]:
                left[held.pop()] += 1
                held += [first, int(second[first])]
                left[held[-2]] -= 1
                left[held[-1]] -= 1
                fitting = longest_fitting()
        offset = 0
        for size in held:
            ends[size] -= 1
            item = order[ends[size]]
            bins[item], offsets[item] = number, offset
            offset += size
        number += 1
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = 2048, shard_rows: int = 50_000) -> DataFrame:
    """``pieces`` with sequence_id and offset, packed into as few sequences as possible.

    Rows are dealt evenly over shards of about ``shard_rows``, fewer if they carry
    their ids, and each task packs its own shard, so no task grows with the corpus. Each shard leaves at most a
    few sequences partly filled. Lengths run from 1 to ``capacity``. ``pieces``
    is written to the checkpoint folder first, so a repeated task sees the same
    rows. Extra columns are kept, except sequence_id and offset, which are replaced.
    """
    work = Workspace(pieces.sparkSession, "packing")
    stored = work.keep(pieces.drop("sequence_id", "offset"))
    carried = F.sum(F.octet_length("ids")) if "ids" in stored.columns else F.lit(0)
    size = stored.agg(F.count("*").alias("rows"), carried.alias("bytes")).first()
    shards = max(1, -(-size.rows // shard_rows), -(-(size.bytes or 0) // SHARD_BYTES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if parts:
            shard = pa.Table.from_batches(parts)
            bins, offsets = best_two_fit(shard.column("length").to_numpy(), capacity)
            bins += TaskContext.get().partitionId() << 32
            yield from (shard.append_column("sequence_id", pa.array(bins))
                        .append_column("offset", pa.array(offsets)).to_batches())

    schema = T.StructType([*stored.schema, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return stored.repartition(shards).mapInArrow(pack, schema)
