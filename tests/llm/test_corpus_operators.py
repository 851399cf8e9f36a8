"""Corpus operators against brute-force versions, over small rows made up for the tests."""

import random
import re

import numpy as np
import pytest

from riskgrid.llm import near_duplicates
from riskgrid.llm.decontamination import find_benchmark_passages
from riskgrid.llm.embedding_links import link_embeddings
from riskgrid.llm.licenses import find_licenses
from riskgrid.llm.line_dedup import remove_repeated_lines
from riskgrid.llm.near_duplicates import near_duplicate_groups
from riskgrid.llm.packing import best_two_fit
from riskgrid.llm.quality import score_quality
from riskgrid.llm.repeated_passages import partly_repeated, remove_repeated_passages
from riskgrid.llm.suffix_array import permuted_prefixes, suffix_array
from riskgrid.llm.toxicity import score_toxicity
from riskgrid.llm.url_filters import UrlRule, judge_urls

DOCS = "doc_id long, text string, component string, n int"


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(3, 9))) for _ in range(words)]


def documents(spark):
    """Copies, near copies, nulls, empty and blank texts, and columns named like the operators' own."""
    base = prose(1, 120)
    texts = [" ".join(base), " ".join(base), " ".join(base[:60] + ["other"] + base[61:]), " ".join(prose(2, 100)),
             None, "", "  \n ", "one", "one", " ".join(base[:30]) + "\n" + " ".join(prose(3, 40)), "x" * 5000]
    return spark.createDataFrame([(i, text, "c", i) for i, text in enumerate(texts)], DOCS)


def groups(links, ids):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_match_brute_force(spark):
    docs = documents(spark)
    sets = {}
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").lower())
        sets[row.doc_id] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = groups(links, sets)
    got = near_duplicate_groups(docs, width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), want[i], want[i] == i) for i, s in sets.items()}


def test_repeated_passages_match_brute_force(spark):
    docs = documents(spark)
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    size, seen = 100, {}
    for text in texts.values():
        for at in range(len(text) - size + 1):
            seen[text[at:at + size]] = seen.get(text[at:at + size], 0) + 1
    want = {}
    for i, text in texts.items():
        gone = {x for at in range(len(text) - size + 1) if seen[text[at:at + size]] > 1 for x in range(at, at + size)}
        want[i] = (bytes(c for x, c in enumerate(text) if x not in gone), len(gone))
    got = remove_repeated_passages(docs, size).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed) for r in got} == want


def test_near_duplicates_without_a_common_leader(spark):
    """Chains of texts in which only neighbours are similar, beside many copies of one text with other changes."""
    rng, texts, words = random.Random(11), [], prose(31, 100)
    for _ in range(60):
        words = words[6:] + prose(rng.randrange(10**6), 6)
        texts.append(" ".join(words))
    base = prose(32, 100)
    for _ in range(200):
        changed = list(base)
        for at in rng.sample(range(100), rng.randint(0, 9)):
            changed[at] = "".join(rng.choices("xyz", k=8))
        texts.append(" ".join(changed))
    rng.shuffle(texts)
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = groups(links, range(len(sets)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(docs, width=2).collect()} == want


def test_links_in_blocks_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    monkeypatch.setattr(near_duplicates, "VOCABULARY", 7)
    rng = random.Random(12)
    sets = {i: sorted(rng.sample(range(12), rng.randint(6, 12))) for i in range(40)}
    members = spark.createDataFrame([(1, i, len(s), i % 5 if i < 20 else 0) for i, s in sets.items()],
                                    "bucket long, id long, size long, component long")
    members = members.join(near_duplicates.open_pairs(members).drop("pairs"), "bucket")
    found = near_duplicates.links_in_buckets(members, spark.createDataFrame(list(sets.items()), "id long, shingles array<long>"), 80)
    main = {i for i in sets if i >= 20 or i % 5 == 0}
    links = [(a, b) for a in sets for b in sets if a < b and not {a, b} <= main
             and 100 * len({*sets[a]} & {*sets[b]}) >= 80 * len({*sets[a]} | {*sets[b]})]
    assert groups([(r.a, r.b) for r in found.collect()], sets) == groups(links, sets)


def test_repeated_passages_at_every_offset(spark):
    """A shared passage just as long as the window, one byte shorter, and longer, between other words."""
    rng = random.Random(13)
    rows = []
    for n, length in enumerate([100, 99, 101, 130, 100, 99, 250]):
        shared = "".join(rng.choices("abcdefgh ", k=length))
        for copy in range(3):
            rows.append((3 * n + copy, f"{' '.join(prose(1000 + 3 * n + copy, 20))}{copy}{shared}{copy}{' '.join(prose(2000 + 3 * n + copy, 20))}"))
    texts = {i: t.encode() for i, t in rows}
    seen = {}
    for text in texts.values():
        for at in range(len(text) - 99):
            seen[text[at:at + 100]] = seen.get(text[at:at + 100], 0) + 1
    want = {i: len({x for at in range(len(t) - 99) if seen[t[at:at + 100]] > 1 for x in range(at, at + 100)}) for i, t in texts.items()}
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 100).collect()
    assert {r.doc_id: r.n_removed for r in got} == want and sum(n > 0 for n in want.values()) == 15


def test_segments_in_several_groups_do_not_match_themselves(spark):
    dealt = [(1, 0, 0, i) for i in range(400)] + [(1, 0, 1, i) for i in range(800)] + [(1, 1, 1, i) for i in range(400, 800)]
    rows = [(*row, random.Random(row[-1]).randbytes(40)) for row in dealt + [(2, 0, 0, i) for i in range(800, 1500)]]
    pieces = spark.createDataFrame(rows, "anchor long, low long, high long, content long, bytes binary").coalesce(1)
    found = partly_repeated(pieces.sortWithinPartitions("anchor", "low", "high"), size=20).collect()
    assert {r.content for r in found} == set(range(1500)) and not any(r.spans for r in found)


def test_suffix_array_and_prefixes():
    rng = np.random.default_rng(5)
    for _ in range(200):
        text = np.append(np.tile(rng.integers(1, 4, rng.integers(0, 30)), rng.integers(1, 4)), 0)
        order = suffix_array(text)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        before, shared = permuted_prefixes(text, order)
        for a, b in zip(order, order[1:]):
            length = next(k for k in range(len(text)) if text[a + k] != text[b + k])
            assert (before[b], shared[b]) == (a, length)


def test_repeated_lines(spark):
    line = " ".join(prose(4, 40))
    near = line.replace(line.split()[0], "changed", 1)
    docs = spark.createDataFrame([(1, f"{line}\nshort", "c", 1), (2, f"short\n{near}\nends here", "c", 1), (3, None, "c", 1), (4, "", "c", 1),
                                  (5, line, "c", 1)], DOCS)
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(docs).collect()}
    assert got == {1: (f"{line}\nshort", 0), 2: ("ends here", 2), 3: (None, 0), 4: ("", 0), 5: ("", 1)}


def test_repeated_short_lines(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.\n\nAll rights", "c", 1), (2, "\n all  Rights reserved.\nrights all\nAll rights", "c", 1)], DOCS)
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(docs).collect()}
    assert got == {1: ("All rights reserved.\n\nAll rights", 0), 2: ("", 3)}  # the order of the words doesn't count


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.repeat(rng.normal(size=(40, 16)), 5, axis=0)
    x += rng.normal(size=x.shape) * rng.choice([0, 0.1, 0.3], size=(len(x), 1))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, x[0].tolist(), None), (905, [], 1)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    want = groups([(a, b) for a, b in np.argwhere(near).tolist() if a < b], range(len(x)))
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_embeddings(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    assert got == {**{i: (int(near[i].sum()) - 1, want[i]) for i in range(len(x))}, **{i: (0, i) for i in range(900, 906)}}


def test_benchmark_with_other_parameters(spark):
    question = "yesterday in town Mary bought 12 red apples and gave Mary's brother 12 km of very long rope before the big storm came"
    items = spark.createDataFrame([(7, question), (8, None), (9, "")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"so {question} again"), (2, question.replace("Mary", "Anna").replace("12", "31")),
                                  (3, question.replace("12", "31", 1)), (4, " ".join(prose(9, 60))), (5, None), (6, "")], "doc_id long, text string")
    got = {(r.doc_id, r.item_id, r.changed) for r in find_benchmark_passages(docs, items).collect()}
    assert got == {(1, 7, False), (2, 7, True)}  # in 3 the two equal numbers differ


def test_benchmark_in_other_letter_case_and_wrapping(spark):
    words = prose(21, 25)
    words[12] = "Mary"
    item = " ".join(words)
    docs = spark.createDataFrame([(1, item.lower()), (2, item.upper()), (3, item.replace(" Mary", "\n  Anna"))], "doc_id long, text string")
    got = find_benchmark_passages(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.changed) for r in got} == {(1, False), (2, False), (3, True)}


def test_benchmark_of_single_words_between_any_separators(spark):
    docs = spark.createDataFrame([(1, "“Égal”—¿été…\tß?"), (2, ""), (3, "…"), (4, None), (5, "autre")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "égal été ß"), (8, "")], "item_id long, text string")
    for width in (1, 3):
        assert {(r.doc_id, r.item_id) for r in find_benchmark_passages(docs, items, width).collect()} == {(1, 7)}


def test_license_notices(spark):
    docs = spark.createDataFrame([(1, " ".join(prose(1, 50)) + " Released under the MIT license. " + " ".join(prose(2, 50))),
                                  (2, "a license to drive"), (3, None), (4, "")], "doc_id long, text string")
    assert [(r.doc_id, r.license) for r in find_licenses(docs).collect()] == [(1, "MIT")]


def test_similar_licenses_keep_their_names(spark):
    work = "This work is licensed under "
    notices = {"CC-BY-4.0": work + "a Creative Commons Attribution 4.0 International License",
               "CC-BY-NC-4.0": work + "a Creative Commons Attribution-NonCommercial 4.0 International License",
               "CC-BY-SA-4.0": work + "a Creative Commons Attribution-ShareAlike 4.0 International License",
               "GPL-2.0": work + "the GNU General Public License, version 2.", "GPL-3.0": work + "the GNU General Public License, version 3.",
               "LGPL-3.0": work + "the GNU Lesser General Public License, version 3.", "AGPL-3.0": work + "the GNU Affero General Public License, version 3.",
               "GPL": work + "the GNU General Public License."}
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(notices.values())], "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in find_licenses(docs).collect()) == list(enumerate(notices))


def test_url_rules_and_aliases(spark):
    rules = [UrlRule("block", "bad.com"), UrlRule("allow", "good.com")]
    pages = [(1, "http://WWW.bad.com/x?q", None), (2, "http://a.org/1", '<link rel="canonical" href="http://bad.com/y">'),
             (3, "http://good.com/2", '<meta http-equiv="refresh" content="0; url=http://bad.com/y">'), (4, "http://c.org/", "<p>"),
             (5, None, None), (6, "nothing", ""), (7, "http://d.org/", '<!-- <link rel="canonical" href="http://bad.com/y"> -->')]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(
        spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert got == {1: ("www.bad.com", "/x", "bad.com/", "block"), 2: ("a.org", "/1", None, "block"),
                   3: ("good.com", "/2", "good.com/", "allow"), 4: ("c.org", "/", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("", "", None, "allow"), 7: ("d.org", "/", None, "allow")}


def test_packing_is_gapless():
    lengths = np.random.default_rng(1).integers(1, 101, 500)
    bins, offsets = best_two_fit(lengths, 100)
    for number in np.unique(bins):
        own = sorted(zip(offsets[bins == number], lengths[bins == number]))
        assert [at for at, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(n for _, n in own) <= 100


@pytest.mark.parametrize("score, label", [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_scores_without_labels(spark, score, label):
    from pyspark.sql import functions as F
    labels = spark.createDataFrame([], f"doc_id long, {label} int")
    rows = score(documents(spark), labels, F.lit(True)).collect()
    assert len(rows) == 11 and all(0 <= r[-1] <= 1 for r in rows)


@pytest.mark.parametrize("operator", [near_duplicate_groups, remove_repeated_passages, remove_repeated_lines, find_licenses])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0
