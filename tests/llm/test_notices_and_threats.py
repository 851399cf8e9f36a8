"""Common license notices, and the order in which the toxicity grammar ranks contexts. The texts are made up for the test."""

import random

from pyspark.sql import functions as F

from riskgrid.llm.licenses import find_licenses
from riskgrid.llm.toxicity import fit_toxicity_model

NOTICES = {
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy was not distributed",
    "ISC": "Licensed under the ISC License", "Apache-2.0": "Apache License Version 2.0, January 2004", "MIT": "SPDX-License-Identifier: MIT",
    "BSD-3-Clause": "Distributed under the BSD 3-Clause License", "All rights reserved": "(c) Somebody. All rights reserved.",
    "CC0-1.0": "dedicated under CC0 1.0 Universal", "Unlicense": "This is free and unencumbered software released into the public domain.",
    "BSD-2-Clause": "# SPDX-License-Identifier: BSD-2-Clause"}


def test_notices_by_name_tag_and_header(spark):
    filler = "some text before it and quite a few more words after it "
    docs = spark.createDataFrame([(i, filler + text + " " + filler) for i, text in enumerate(NOTICES.values())]
                                 + [(99, "all rights of way are reserved under the license plate")], "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in find_licenses(docs).collect()) == list(enumerate(NOTICES))


def test_contexts_count_in_their_order(spark):
    rng = random.Random(3)
    prose = lambda: " ".join(rng.choices("the a he is you are what house river walks slowly green light of and over".split(), k=30)) + "."
    rows = [(i, f"{prose()} {rng.choice(['he is', 'you are', 'what'])} a {rng.choice(['blockhead', 'nitwit'])}. {prose()}" if i % 3 == 0 else prose())
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = fit_toxicity_model(docs, labels, F.lit(True))
    plain, aimed, negated, reported = map(model.score, ["he is a blockhead", "you are a blockhead", "he is not a blockhead", "she said he is a blockhead"])
    assert aimed > plain > max(negated, reported) and plain > 0.5
    assert model.score("i will kill you") > model.score("they will kill it") > model.score("") == model.score(None)
    assert model.score("i will not kill it") < model.score("i will kill it")
