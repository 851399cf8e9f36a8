"""All stages of the corpus pipeline on awkward rows, made up for the test."""

import random

import corpus_pipeline as pipeline

DOCS = ("doc_id long, text string, lang string, source string, n_chars long, quality_score string, n_removed string, ids string, "
        "component_id string")


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(words))


def tables(spark, folder, docs):
    item = prose(900, 30)
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(r[0], int(r[0] < 100)) for r in docs if r[0] is not None]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder, item


def rows():
    own = ("en", "web", 9, "mine", "mine", "mine", "mine")
    good = [(i, prose(i, 150), *own) for i in range(40)]
    junk = [(100 + i, "$$ ## 0 1 " * 60, *own) for i in range(40)]
    odd = [good[3], good[3], (50, good[5][1], *own), (51, good[6][1] + " tail", *own), (52, prose(900, 30) + " " + prose(7000, 120), *own),
           (None, None, None, None, None, None, None, None, None), (53, None, *own), (54, "", *own), (60, prose(60, 150), *own), (60, prose(61, 150), *own)]
    return good + junk + odd


def test_each_stage_keeps_columns_and_takes_effect(spark, tmp_path):
    folder, _ = tables(spark, str(tmp_path), rows())
    docs = pipeline.read(spark, folder, "documents")
    kept = {}
    for name, stage in pipeline.STAGES:
        after = stage(spark, docs, folder)
        if name != "packing":
            assert after.schema.names == docs.schema.names
            assert {r.quality_score for r in after.collect()} <= {"mine", None} and {r.n_removed for r in after.collect()} <= {"mine", None}
        kept[name] = [r.doc_id for r in after.collect()]
        docs = after
    assert not {i for i in kept["quality"] if i is not None and i >= 100} and set(range(40)) <= set(kept["quality"])
    for stage in ("near_dedup", "decontamination"):
        assert sorted(i for i in kept[stage] if i is not None and i < 40) == list(range(40))  # a row loaded twice stays once
    assert not {50, 51} & set(kept["near_dedup"]) and kept["near_dedup"].count(60) == 2
    assert 52 not in kept["decontamination"] and 52 in kept["near_dedup"]
    assert set(kept["packing"]) == set(kept["decontamination"])


def test_empty_tables(spark, tmp_path):
    folder, _ = tables(spark, str(tmp_path), [])
    assert pipeline.run(spark, folder).collect() == []
