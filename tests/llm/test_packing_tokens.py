"""Token ids against a plain call of the tokenizer, and where pieces are cut and placed."""

import os

import numpy as np
from tokenizers import Tokenizer

from riskgrid.llm.packing import pack_pieces, token_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["plain words, and more words", "end<|endoftext|>of one <|endoftext|> and  another<|endoftext|>", "<|endoftext|>", "", None, " lead trail ",
         "two  spaces\n\n and\ttabs \r\n", "don't  it's 12 345 67890", "ünï çödé 日本語 🙂 x", "a b　c   d", "x" * 3000, "many words " * 3000]


def test_ids_equal_a_plain_call_and_pieces_join_up(spark):
    tokenizer = Tokenizer.from_file(FILE)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    packed = pack_pieces(token_pieces(docs, FILE, length=64), capacity=64, shard_rows=40).collect()
    for doc_id, text in enumerate(TEXTS):
        pieces = sorted((r for r in packed if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in pieces), dtype="<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0], text and text[:40]
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces[:-1]]).tolist()
        assert all(r.length == 64 for r in pieces[1:])
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
