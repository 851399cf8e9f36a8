"""Vector codes against a search of every codebook entry, over vectors made up for the test."""

import numpy as np
import pytest

from riskgrid.llm.vector_codes import Codebook, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(vectors, parts, size, rounds):
    points = np.floor(np.array(vectors, dtype=np.float64) * 256).astype(np.int64).reshape(len(vectors), parts, -1)
    books = points[:size].swapaxes(0, 1).copy()
    for turn in range(rounds + 1):
        gaps = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = gaps.argmin(axis=2)
        for part in range(parts if turn < rounds else 0):
            for entry in set(codes[:, part]):
                books[part, entry] = points[codes[:, part] == entry, part].sum(axis=0) // (codes[:, part] == entry).sum()
    return [("".join(f"{c:02x}" for c in code), int(gap)) for code, gap in zip(codes, gaps.min(axis=2).sum(axis=1))], books


def test_search_finds_the_nearest_entry_and_the_lowest_of_equal_ones():
    rng = np.random.default_rng(4)
    for spread in (2, 10, 1000):  # the small grid is full of ties and repeated entries
        entries, points = rng.integers(-spread, spread, (40, 3)), rng.integers(-spread, spread, (500, 3))
        gaps = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        code, distance = Codebook(entries).nearest(points)
        assert (code == gaps.argmin(axis=1)).all() and (distance == gaps.min(axis=1)).all()


def test_codes_match_a_full_search(spark):
    rng = np.random.default_rng(5)
    vectors = np.float32(rng.normal(size=(300, 8)) * rng.choice([0.1, 1.0], size=(300, 1)))
    vectors[20:40] = vectors[0]
    rows = [(i, v.tolist(), i % 3 or None, "x") for i, v in enumerate(vectors)]
    odd = [(900, None, 1, None), (901, [1.0] * 7 + [None], 1, None), (902, [float("nan")] * 8, 1, None),
           (903, [float("inf")] * 8, None, None), (904, [1.0], 1, None), (905, [], 1, None)]
    frame = spark.createDataFrame(odd + rows[::-1], SCHEMA).repartition(5)
    for size in (16, 256):
        codes, books = compress_vectors(frame, parts=4, size=size, rounds=2)
        want, want_books = plain_codes(vectors, 4, size, 2)
        assert {r.vec_id: (r.label, r.code, r.error) for r in codes.collect()} == {i: (i % 3 or None, *want[i]) for i in range(300)}
        assert (books == want_books).all()


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(1, [0.5, -0.5], 3, ""), (1, [0.5, -0.5], 3, "")], SCHEMA)
    codes, _ = compress_vectors(one, parts=2, size=64)
    assert [(r.code, r.error) for r in codes.collect()] == [("0000", 0)] * 2
    assert compress_vectors(one.limit(0))[0].collect() == []
    with pytest.raises(ValueError):
        compress_vectors(one, parts=16)
