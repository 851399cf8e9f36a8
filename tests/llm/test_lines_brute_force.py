"""Line removal against a comparison of every line with every earlier one, over lines made up for the test."""

import random

import numpy as np
import pyarrow as pa

from riskgrid.llm.hashing import text_chunks
from riskgrid.llm.line_dedup import CELLS, ENTRY, apart, candidates, cell_of, line_shingles, listed_lines, order_within_lines, remove_repeated_lines, repeated


def left_over(docs):
    earlier, kept = [], {}
    for doc_id, text in sorted(docs):
        lines = []
        for line in (text or "").split("\n"):
            words = set(line.lower().split())
            repeated = any(100 * len(words & other) >= 80 * len(words | other) for other in earlier) if words else False
            if words:
                earlier.append(words)
            if not repeated:
                lines.append(line)
        kept[doc_id] = "\n".join(lines)
    return kept


def test_lines_with_changed_words_match_brute_force(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    lines = [" ".join(rng.sample(words, rng.choice([1, 2, 3, 5, 10, 20, 40]))) for _ in range(60)]
    docs = []
    for doc_id in range(60):
        text = []
        for _ in range(rng.randint(0, 6)):
            line = rng.choice(lines + [lines[0]] * 20).split()
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                line[rng.randrange(len(line))] = rng.choice(words).upper()
            text.append(" ".join(line))
        docs.append((doc_id, "\n".join(text)))
    got = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: r.text for r in got} == left_over(docs)


def test_one_changed_word_in_twenty_and_clashing_columns(spark):
    line = [f"word{i}" for i in range(20)]
    docs = spark.createDataFrame([(1, " ".join(line), "a", 7), (2, " ".join(line[:9] + ["other"] + line[10:]), "b", 7)],
                                 "doc_id long, text string, lines string, removed_lines int")
    rows = remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, " ".join(line), "a", 7, 0), (2, "", "b", 7, 1)]


def test_near_copies_take_one_pair_each_unless_all_are_wanted():
    rows = np.zeros(300, dtype=ENTRY)
    rows["size"], rows["doc"], rows["wanted"] = 40, np.arange(300), True
    a, b, stopped = candidates(rows, 80, every=False)
    assert a.tolist() == [0] * 299 and sorted(b.tolist()) == list(range(1, 300)) and stopped.all()
    a, b, stopped = candidates(rows, 80, every=True)
    assert len(set(zip(a.tolist(), b.tolist()))) == 300 * 299 // 2 and not stopped.any()


def test_a_line_looks_past_candidates_that_only_may_be_similar():
    rows = np.zeros(4, dtype=ENTRY)
    rows["size"], rows["low"], rows["wanted"] = 9, [0b11, 0b1100, 0b110000, 0], [False, False, False, True]
    a, b, stopped = candidates(rows, 80, every=False)
    assert a.tolist() == [0, 1, 2] and b.tolist() == [3, 3, 3] and not stopped.any()


def test_numbers_are_sorted_within_lines_to_the_last_bit():
    line = np.array([0, 5, 0, 5, 5, 0])
    number = np.array([9, 3, 2**64 - 1, 2, 3, 8], dtype=np.uint64)
    order = order_within_lines(line, number)
    assert list(zip(line[order].tolist(), number[order].tolist())) == sorted(zip(line.tolist(), number.tolist()))
    assert len(order_within_lines(line[:0], number[:0])) == 0
    assert order_within_lines(line, np.zeros(6, dtype=np.uint64), "stable").tolist() == [0, 2, 5, 1, 3, 4]


def test_only_lists_of_marked_cells_are_written(spark):
    texts = ["one two three\nfour five six", "seven two eight", "nine ten eleven"]
    docs = spark.createDataFrame([(i, i, text) for i, text in enumerate(texts)], "doc long, doc_id long, text string")
    cells = np.zeros(CELLS, dtype=bool)
    cells[cell_of(line_shingles(np.frombuffer(b"two", dtype=np.uint8), np.array([0, 3]), 1)[0])] = True
    rarity = np.full(CELLS, 2, dtype=np.float32)

    def listed(*cells):
        rows = listed_lines(docs, rarity, 10, 1, *cells).collect()
        return np.concatenate([np.frombuffer(row.entries, dtype=ENTRY) for row in rows])

    assert len(listed()) == 12
    assert sorted(listed(cells)[["doc", "line"]].tolist()) == [(0, 0), (1, 0)]


def test_lines_misled_by_their_first_candidate_still_find_a_similar_one(spark):
    """The first two lines are so long that their sketches look alike, though few of their words agree."""
    shared, first, second = ([f"{kind}{i}" for i in range(n)] for kind, n in (("both", 400), ("a", 1600), ("b", 1600)))
    lines = [" ".join(shared + first), " ".join(shared + second), " ".join(["new", *shared[1:], *second])]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert [r.n_removed for r in got] == [0, 0, 1]


def test_chosen_lines_become_texts_of_their_own():
    texts = ["a b\n\nc\n", "", None, "d\ne", "f"]
    rows = pa.RecordBatch.from_pydict({"text": pa.array(texts), "chosen": pa.array([[2, 0], [], None, [1], [0]], pa.list_(pa.int32()))})
    (_, data, bounds), = text_chunks(rows)
    row, line, data, bounds = apart(rows, data, bounds)
    found = [data[a:b].tobytes().decode().strip() for a, b in zip(bounds, bounds[1:])]
    assert list(zip(row.tolist(), line.tolist(), found)) == [(0, 2, "c"), (0, 0, "a b"), (3, 1, "e"), (4, 0, "f")]


def test_numbers_that_occur_more_than_once():
    assert repeated(np.array([7, 3, 7, 1, 3, 9])).tolist() == [True, True, True, False, True, False]
    assert repeated(np.zeros(0, dtype=np.uint32)).tolist() == []
