"""License notices in documents: MinHash bands over text windows, then exact containment.

Only DataFrame functions are used.
"""

from __future__ import annotations

import re
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GNU = [("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Library General", "2"), ("LGPL", "Lesser General", "2.1"),
       ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3")]
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def gnu_notices() -> list[tuple[str, str]]:
    """Notices of the GNU licenses, with and without a version."""
    found = []
    for short, name, version in GNU:
        full = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
        header = "redistribute it and/or modify it under the terms of the [GNU {} Public License] as published by the Free Software Foundation"
        found += [(full, f"This work is licensed under the [GNU {name} Public License, version {version}]."),
                  (full, f"under the [GNU {name} Public License, version {version}]"),
                  (full, f"under the [GNU {name} Public License v{version}]"),
                  (full, f"{header.format(name)}, either [version {version}] of the License"),
                  (short, header.format(name)), (short, f"licensed under the [GNU {name} Public License]")]
    return list(dict.fromkeys(found))


def creative_commons_notices() -> list[tuple[str, str]]:
    found = []
    for code, name in CREATIVE_COMMONS.items():
        for version, scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
            found += [(f"CC-{code}-{version}", f"This work is licensed under a [Creative Commons {name} {version}] {scope} License."),
                      (f"CC-{code}-{version}", f"under the [Creative Commons {name} {version}] {scope} License"),
                      (f"CC-{code}-{version}", f"Licensed under [CC {code} {version}].")]
    return found


# Licenses by their SPDX identifier, with the names that notices use.
NAMES = {
    "MIT": ("MIT License",), "ISC": ("ISC License",), "0BSD": ("Zero-Clause BSD License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"), "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "BSD": ("BSD License",), "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v2.0"), "Unlicense": ("Unlicense",),
    "BSL-1.0": ("Boost Software License, Version 1.0",), "Artistic-2.0": ("Artistic License 2.0",), "Zlib": ("zlib License",),
}
OTHER_IDENTIFIERS = ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0")


def named_notices() -> list[tuple[str, str]]:
    """Notices that give a license by its name or its SPDX tag."""
    named = [(license, f"under the [{name}]") for license, names in NAMES.items() for name in names]
    return named + [(license, f"[SPDX-License-Identifier: {license}]") for license in (*NAMES, *OTHER_IDENTIFIERS)]


# Notices and standard header texts of common licenses: (license, text). The words in
# brackets tell a license from similar ones, so a text must hold them as they are.
NOTICES = [
    ("MIT", "Released under the [MIT License]."),
    ("MIT", "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the [Apache License, Version 2.0]."),
    ("BSD", "[Redistribution and use in source and binary forms], with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("Apache-2.0", "[Apache License Version 2.0, January 2004]"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]"),
    ("ISC", "[Permission to use, copy, modify, and/or distribute] this software for any purpose with or without fee is hereby granted"),
    ("CC0-1.0", "[CC0 1.0 Universal]"), ("CC0-1.0", "under the [Creative Commons CC0 1.0] Universal"),
    ("Unlicense", "This is free and unencumbered software [released into the public domain]"),
    ("All rights reserved", "[All rights reserved]"),
    *named_notices(), *gnu_notices(), *creative_commons_notices(),
]
BANDS = 16


def notice_words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def distinguishing_phrases(text: str) -> list[str]:
    """The bracketed parts of a notice, as words between single spaces."""
    return [f" {' '.join(notice_words(part))} " for part in re.findall(r"\[(.*?)\]", text)]


def required_words(words: list[str], share: float) -> set[str]:
    """Words of which a text must hold one to contain ``share`` of the notice's word pairs.

    Taken longest first, until the pairs without any of them are too few.
    """
    pairs = set(zip(words, words[1:]))
    chosen: set[str] = set()
    for word in sorted(set(words), key=lambda word: (-len(word), word)):
        if sum(chosen.isdisjoint(pair) for pair in pairs) < ceil(share * len(pairs)):
            break
        chosen.add(word)
    return chosen


def pair_hashes(words: Column) -> Column:
    """Hashes of the two-word shingles of an array of words, in order."""
    return F.when(F.size(words) > 1, F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
                                                lambda a, b: F.xxhash64(a, b))).otherwise(F.array().cast("array<bigint>"))


def minhash_bands(shingles: Column) -> Column:
    """One band for each of ``BANDS`` hash functions: the smallest hash, marked with the band's number."""
    return F.array(*[F.xxhash64(F.lit(band), F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, F.lit(band)))))
                     for band in range(BANDS)])


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """license, length in words, shingles, distinguishing phrases and band keys of every template."""
    rows = [(name, notice_words(text), distinguishing_phrases(text)) for name, text in notices]
    table = spark.createDataFrame(rows, "license string, words array<string>, phrases array<string>")
    table = table.withColumn("shingles", F.array_distinct(pair_hashes(F.col("words"))))
    return table.select("license", F.size("words").alias("length"), "shingles", "phrases",
                        F.explode(minhash_bands(F.col("shingles"))).alias("band"))


def windows_around(required: set[str], length: int) -> Column:
    """(length, width, word): windows of the column ``words`` for notices of ``length`` words, where they hold a required word."""
    step, width = max(1, length // 4), length + length // 4
    need = F.array(*map(F.lit, sorted(required)))
    hits = F.array_compact(F.transform("words", lambda word, at: F.when(F.array_contains(need, word), at)))
    starts = F.transform(hits, lambda at: F.sequence(F.greatest(F.lit(0), F.ceil((at - width + 1) / step) * step),
                                                     F.floor(at / step) * step, F.lit(step).cast("long")))
    return F.transform(F.array_distinct(F.flatten(starts)), lambda at: F.struct(
        F.lit(length).alias("length"), F.lit(width).alias("width"), (at + 1).cast("int").alias("word")))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, share: float = 0.8) -> DataFrame:
    """(doc_id, license, containment, word): the license notices in each document, one row for each license.

    A notice is found where a window of the text holds at least ``share`` of its
    distinct two-word shingles and all words in the notice's brackets, in their
    order; ``word`` is the first such window's position. Where several notices
    have their first bracket at one place of the text, the one with the longest
    bracketed phrases counts, so a version is preferred to none.
    Case and punctuation don't count. Windows are a quarter longer than the
    notice and start at every quarter of its length, so each occurrence lies
    within one. Such a window is at least 0.64 similar to the notice, and with 16
    bands of one hash it misses every band with a probability below one in ten
    million. Texts without any word that a notice must have are set aside first;
    this loses no match. Null, empty and one-word texts have none. Repeated rows
    of a doc_id count once.
    """
    lengths: dict[int, set[str]] = {}
    for _, text in notices:
        words = notice_words(text)
        lengths.setdefault(len(words), set()).update(required_words(words, share))
    wanted = "|".join(sorted(set().union(*lengths.values())))
    templates = F.broadcast(notice_table(docs.sparkSession, notices))  # as large as the list of notices
    words = F.split(F.lower("text"), "[^a-z0-9]+")
    found = (docs.where(F.col("text").rlike(f"(?i)(?<![a-z0-9])(?:{wanted})(?![a-z0-9])"))
             .select("doc_id", F.xxhash64("text").alias("row"), F.filter(words, lambda word: word != "").alias("words")))
    windows = F.flatten(F.array(*[windows_around(required, length) for length, required in sorted(lengths.items())]))
    windows = found.select("doc_id", "row", "words", F.explode_outer(windows).alias("window"))
    shingled = (windows.select("doc_id", "row", "window.*", F.slice("words", F.col("window.word"), F.col("window.width")).alias("own"))
                .select("doc_id", "row", "length", "word", F.concat(F.lit(" "), F.array_join("own", " "), F.lit(" ")).alias("around"),
                        F.array_distinct(pair_hashes(F.col("own"))).alias("own")))
    candidates = (shingled.where(F.size("own") > 0)
                  .select("doc_id", "row", "length", "word", "around", "own", F.explode(minhash_bands(F.col("own"))).alias("band"))
                  .join(templates, ["length", "band"]))
    held = F.size(F.array_intersect("own", "shingles")) / F.size("shingles")
    before = F.split_part("around", F.get("phrases", F.lit(0)), F.lit(1))
    place = F.col("word") + F.coalesce(F.size(F.split(before, " ")) - 1, F.lit(0))
    matches = (candidates.where(F.forall("phrases", lambda phrase: F.contains(F.col("around"), phrase)))
               .select("doc_id", "row", place.alias("place"), F.length(F.array_join("phrases", "")).alias("exact"),
                       held.alias("held"), (-F.col("word")).alias("back"), "license").where(F.col("held") >= share))
    best = matches.groupBy("doc_id", "row", "place").agg(F.max(F.struct("exact", "held", "back", "license")).alias("best"))
    return (best.select("doc_id", "best.*").groupBy("doc_id", "license")
            .agg(F.max("held").alias("containment"), F.min(-F.col("back")).cast("long").alias("word")))
