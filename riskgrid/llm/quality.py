"""Document quality: boosted trees over statistics of the whole text."""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.llm.boosting import BoostedTrees, fit_boosted_trees
from riskgrid.llm.storage import labelled_sample

BYTES = np.arange(256)
UPPER = (BYTES >= 65) & (BYTES <= 90)
LOWER = (BYTES >= 97) & (BYTES <= 122)
DIGIT = (BYTES >= 48) & (BYTES <= 57)
SPACE = (BYTES == 32) | ((BYTES >= 9) & (BYTES <= 13))
PROSE_MARK = np.isin(BYTES, np.frombuffer(b".,;:?'\"-()", dtype=np.uint8))
SYMBOL = (BYTES > 32) & (BYTES < 127) & ~(UPPER | LOWER | DIGIT | PROSE_MARK)


def text_statistics(text: str | None) -> list[float]:
    """Sixteen statistics of a whole text; null counts as empty, and no text is cut short."""
    data = (text or "").encode("utf-8", "replace")
    count = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    size = max(1, len(data))
    words = data.split()
    lines = data.split(b"\n")
    n_words = max(1, len(words))
    letters = max(1, count[UPPER].sum() + count[LOWER].sum())
    share = count / size
    return [
        np.log1p(len(data)),
        np.log1p(len(words)),
        (len(data) - count[SPACE].sum()) / n_words,
        count[UPPER].sum() / letters,
        share[DIGIT].sum(),
        share[PROSE_MARK].sum(),
        share[SYMBOL].sum(),
        share[SYMBOL].max(),
        share[128:].sum(),
        len(set(words)) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        sum(map(eq, words, words[2:])) / n_words,
        len(set(lines)) / len(lines),
        np.log1p(len(data) / len(lines)),
        count[ord(".")] / n_words,
        -float((share[share > 0] * np.log(share[share > 0])).sum()),
    ]


def statistics_table(texts: pd.Series) -> np.ndarray:
    return np.array([text_statistics(text) for text in texts], dtype=float).reshape(len(texts), -1)


def fit_quality_model(docs: DataFrame, labels: DataFrame, training, max_rows: int = 20_000) -> BoostedTrees:
    """Learn ``labels.quality`` from at most ``max_rows`` labelled documents.

    The statistics are computed on the executors. Only they, 17 numbers a row,
    reach the driver, where the trees are fitted.
    """
    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series(list(statistics_table(texts)))

    rows = (labelled_sample(docs, labels, "quality", training, max_rows)
            .select(statistics("text").alias("x"), "label").toPandas())
    width = len(text_statistics(""))
    x = np.array(rows["x"].tolist(), dtype=float).reshape(-1, width)
    order = np.lexsort(np.column_stack([x, rows["label"]]).T)
    return fit_boosted_trees(x[order], rows["label"].to_numpy(dtype=float)[order])


def quality_score(model: BoostedTrees):
    """A column function from text to the probability that the document is good."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.predict(statistics_table(texts)))

    return score


def score_quality(docs: DataFrame, labels: DataFrame, training, max_rows: int = 20_000) -> DataFrame:
    """``docs`` with a column ``quality_score`` from 0 to 1.

    Every row is scored over its whole text, null and empty texts included. An
    input column named quality_score is replaced. With no labelled rows every
    score is 0.5.
    """
    model = fit_quality_model(docs, labels, training, max_rows)
    return docs.withColumn("quality_score", quality_score(model)("text"))
