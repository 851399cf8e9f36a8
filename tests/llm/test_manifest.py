"""The Merkle manifest against a plain in-memory tree, over rows made up for the test."""

import hashlib

from pyspark.sql import functions as F

from riskgrid.llm.manifest import build_manifest, proof_digest, verify_copy

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, level int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [row.doc_id, row.source, row.lang, row.n_chars, row.text]
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def joined(nodes, fanout):
    """The root of ``nodes``, lists of (digest, leaves), each leaf's path growing on the way."""
    while len(nodes) > 1:
        runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
        for run in runs:
            for at, (_, leaves) in enumerate(run):
                for one in leaves:
                    one["path"].append(("".join(n[0] for n in run[:at]), "".join(n[0] for n in run[at + 1:])))
        nodes = [(sha(*(n[0] for n in run)), [one for n in run for one in n[1]]) for run in runs]
    return nodes[0]


def proofs(rows, fanout):
    tops = []
    for source in sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        mine = sorted((r for r in rows if r.source == source), key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r)))
        digest, leaves = joined([(leaf(r), [dict(doc_id=r.doc_id, leaf=leaf(r), path=[])]) for r in mine], fanout)
        tops.append((digest, [dict(one, subroot=digest) for one in leaves]))
    root, leaves = joined(tops, fanout)
    return root, {(one["doc_id"], one["leaf"], one["subroot"], sha(*(x for step in one["path"] for x in step))) for one in leaves}


def documents(spark):
    """Sources of many sizes, among them none, an empty one and one beyond ASCII, and a row that occurs twice."""
    sizes = {"a": 1, "b": 2, "c": 3, "d": 4, "e": 10, "f": 28, None: 5, "": 3, "é": 2}
    rows = [(1000 * k + i, source, None if i % 4 == 3 else "en", None if i % 3 == 2 else i, text, "x", i)
            for k, (source, size) in enumerate(sizes.items()) for i in range(size)
            for text in [(None, "", "one\nline", "äö\n" * i)[i % 4]]]
    return spark.createDataFrame([*rows, rows[5], (None, "f", None, None, None, None, None)], SCHEMA)


def test_digests_and_proofs_equal_those_of_a_plain_tree(spark):
    docs = documents(spark)
    for fanout in (2, 3):
        checked = verify_copy(build_manifest(docs, fanout), docs).withColumn("proof", proof_digest()).collect()
        root, want = proofs(docs.collect(), fanout)
        assert len(checked) == docs.count()
        assert {(r.doc_id, r.leaf, r.subroot, r.proof) for r in checked} == want
        assert all(r.verified and r.folded_root == r.root == root for r in checked)


def test_altered_and_missing_documents_fail(spark):
    docs = documents(spark)
    copy = docs.where("not doc_id <=> 5004").withColumn("text", F.when(F.col("doc_id") == 5002, "other").otherwise(F.col("text")))
    checked = verify_copy(build_manifest(docs), copy).collect()
    assert {r.doc_id for r in checked if not r.verified} == {5002, 5004}
    assert [r.folded_root is None for r in checked if r.doc_id in (5002, 5004)].count(True) == 1


def test_single_document_and_empty_set(spark):
    one = spark.createDataFrame([(7, "s", "en", 1, "t", "", 0)], SCHEMA)
    row = verify_copy(build_manifest(one), one).collect()[0]
    assert row.leaf == row.subroot == row.root == leaf(one.first()) and row.path == [] and row.verified
    manifest = build_manifest(one.limit(0))
    assert manifest.root is None and verify_copy(manifest, one).collect() == []
