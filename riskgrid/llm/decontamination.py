"""Benchmark passages in documents, also with other numbers, names or units.

Only DataFrame functions are used. Numbers, names and units become typed
placeholders, windows of the resulting templates are joined by hash, and the
values in the placeholders must correspond consistently.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrid.llm.storage import Workspace, only_keys

# Private-use characters that mark a word as a number, a unit after a number, or a name.
NUMBER, UNIT, NAME = "", "", ""
UNITS = ("km|cm|mm|m|kg|g|mg|l|ml|s|h|min|km/h|mph|miles?|meters?|metres?|kilometers?|kilometres?|grams?|kilograms?|"
         "pounds?|feet|foot|inch(?:es)?|lit(?:er|re)s?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|dollars?|euros?|cents?")


SEPARATORS = string.punctuation + string.whitespace + "¡¿«»“”„‘’…–—"
NAME_PATTERN = r"\p{Lu}(?<=[\p{L}\p{N},;] \p{Lu})\p{Ll}+"


def marked_text(text: Column, keep_value: str = "$0") -> Column:
    """The text in lower case, with numbers, units after numbers, and capitalised words inside a sentence marked.

    With an empty ``keep_value`` only the marks are left of them.
    """
    marks = F.contains(text, F.lit(NUMBER)) | F.contains(text, F.lit(UNIT)) | F.contains(text, F.lit(NAME))
    text = F.when(marks, F.translate(text, NUMBER + UNIT + NAME, "   ")).otherwise(text)
    text = F.regexp_replace(text, r"[\t-\r]\s*| \s+", " ")
    text = F.regexp_replace(text, NAME_PATTERN, NAME + keep_value)
    text = F.regexp_replace(text, rf"(?<=\d)\s?({UNITS})\b", f" {UNIT}{keep_value.replace('0', '1')}")
    return F.lower(F.regexp_replace(text, r"\d+", f" {NUMBER}{keep_value} "))


def with_words(texts: DataFrame, text: Column, words: str = "words") -> DataFrame:
    """``texts`` with the words of ``text``: what lies between white space and punctuation."""
    spaced = F.translate(text, SEPARATORS, " " * len(SEPARATORS))
    return texts.withColumn(words, F.array_remove(F.split(spaced, " "), ""))


def template_windows(texts: DataFrame, key: str, width: int) -> DataFrame:
    """(key, at, window): the hash of each run of ``width`` template words in a column ``text``."""
    shapes = with_words(texts.select(key, "text"), marked_text(F.col("text"), ""), "shape")
    count = F.greatest(F.size("shape") - width + 1, F.lit(0))
    runs = F.arrays_zip(*[F.slice("shape", k + 1, count).alias(f"word{k}") for k in range(width)])
    # The outer form, and no filter on "shape": Spark would push either below the split and work out the words many times.
    runs = shapes.select(key, F.posexplode_outer(runs).alias("at", "run"))
    return runs.select(key, "at", F.when(F.col("at").isNotNull(), F.xxhash64("run")).alias("window"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 5, share: float = 0.8) -> DataFrame:
    """(doc_id, item_id, containment, changed) for every benchmark item found in a document.

    Texts are compared as they are, and again in lower case, where names are plain
    words: a copy in other letter case has other names. One of the two is enough.

    An item is found if a document holds at least ``share`` of its distinct
    template windows of ``width`` words, and if at the position where most of them
    lie each of the item's numbers, names and units stands for one value
    throughout. ``changed`` tells whether any of these values differs, that is,
    whether the question was given new parameters. Items with fewer than ``width``
    words, and windows of placeholders alone, are no evidence. Null and empty
    texts contain nothing. Repeated rows of a doc_id count once.
    """
    work = Workspace(docs.sparkSession, "decontamination")
    lower = F.lower("text").alias("text")
    found = passages_in_one_form(docs.select("doc_id", "text"), benchmark, width, share, work).unionByName(
        passages_in_one_form(docs.select("doc_id", lower), benchmark.select("item_id", lower), width, share, work))
    return found.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"), F.max("changed").alias("changed"))


def passages_in_one_form(docs: DataFrame, benchmark: DataFrame, width: int, share: float, work: Workspace) -> DataFrame:
    """(doc_id, item_id, containment, changed) of the items found with the texts' letter case as given."""
    benchmark = benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select("item_id", "text")
    items = work.keep(with_words(benchmark, marked_text(F.col("text")), "item_words").drop("text"))
    literal = F.exists(F.slice("item_words", F.col("at") + 1, width),
                       lambda word: ~F.substring(word, 1, 1).isin(NUMBER, UNIT, NAME))
    shapes = work.keep(template_windows(benchmark, "item_id", width).join(items, "item_id").where(literal)
                       .select("item_id", F.col("at").alias("item_at"), "window"))
    sizes = shapes.groupBy("item_id").agg(F.countDistinct("window").alias("n"))
    found = only_keys(template_windows(docs.where("doc_id is not null"), "doc_id", width),
                      shapes.select("window").distinct(), "window")
    hits = found.join(shapes, "window")
    shared = work.keep(hits.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"), "window").agg(F.lit(1))
                       .groupBy("doc_id", "item_id", "shift").agg(F.collect_set("window").alias("windows")))
    whole = (shared.groupBy("doc_id", "item_id")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("windows")))).alias("held"),
                  F.max(F.struct(F.size("windows").alias("size"), "shift")).alias("best"))
             .join(sizes, "item_id").where(F.col("held") >= share * F.col("n")))
    whole = work.keep(whole.select("doc_id", "item_id", (F.col("held") / F.col("n")).alias("containment"),
                                   F.col("best.shift").alias("shift")))
    suspects = only_keys(docs.where(F.col("text").isNotNull()), whole.select("doc_id").distinct(), "doc_id")
    texts = with_words(suspects.select("doc_id", "text"), marked_text(F.col("text"))).drop("text")
    own = F.slice("words", F.greatest(F.col("shift"), F.lit(0)) + 1, F.size("item_words"))
    theirs = F.slice("item_words", F.greatest(-F.col("shift"), F.lit(0)) + 1, F.size("item_words"))
    slots = F.filter(F.arrays_zip(theirs.alias("item"), own.alias("doc")),
                     lambda pair: F.substring(pair["item"], 1, 1).isin(NUMBER, UNIT, NAME)
                     & (F.substring(pair["item"], 1, 1) == F.substring(pair["doc"], 1, 1)))
    matched = (whole.join(texts, "doc_id").join(items, "item_id")
               .select("doc_id", "item_id", "containment", F.array_distinct(slots).alias("slots")))
    consistent = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda pair: pair["item"])))
    return (matched.where(consistent)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"), F.max(F.exists(
                "slots", lambda pair: pair["item"] != pair["doc"])).alias("changed")))
