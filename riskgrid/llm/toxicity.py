"""Toxicity: clauses matched by composed weighted transducers.

Words become symbols (insult, threat, target, negation, reported speech, clause
end). A cascade of small transducers then reads the symbols and marks each
insult or threat by its context: plain, aimed at a person, negated or reported.
The insult words with their weights, and the weight of each kind of match, are
learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.llm.storage import labelled_sample

WORD = re.compile(r"[^\W_]+|[.!?;\n]")
STEM_LENGTHS = (4, 5, 6, 7)
# Least weight of a plain match over negated and reported ones, and of an aimed match over a plain one.
INSULT_STEPS, THREAT_STEPS = (0.5, 0.5), (1.0, 4.0)

# Closed word classes of the grammar in English, French, German and Spanish.
TARGETS = frozenset("you your yourself tu toi vous te ton votre du dich dir ihr euch dein usted tú ti vosotros".split())
NEGATIONS = frozenset("not never no isn aren wasn weren ain ne pas jamais nicht kein keine nie nunca jamás".split())
REPORTS = frozenset("said says called reported quoted wrote dit disait écrit sagte schrieb nannte dijo llamó escribió".split())
THREATS = frozenset("kill hurt destroy beat tuer frapper détruire töten schlagen zerstören matar golpear destruir".split())

INSULT, THREAT, TARGET, NEGATION, REPORT, END = "insult", "threat", "target", "negation", "report", "end"
KINDS = ("insult", "aimed insult", "negated insult", "reported insult",
         "threat", "aimed threat", "negated threat", "reported threat")
CLASSES = ((TARGETS, TARGET), (NEGATIONS, NEGATION), (REPORTS, REPORT), (THREATS, THREAT))


@dataclass(frozen=True)
class Transducer:
    """Arcs (state, symbol) -> (next state, output). Without an arc, the state stays and the symbol passes."""

    arcs: dict = field(default_factory=dict)

    def step(self, state, symbol):
        return self.arcs.get((state, symbol), (state, symbol))


def context(trigger: str, mark: str, span: str) -> Transducer:
    """After ``trigger``, insults and threats carry ``mark``: the next one only, or all to the clause's end."""
    arcs = {("", trigger): ("on", trigger), ("on", END): ("", END)}
    for symbol in (INSULT, THREAT):
        arcs["on", symbol] = ("" if span == "next" else "on", f"{mark} {symbol}")
    return Transducer(arcs)


def compose(first: Transducer, second: Transducer, symbols) -> Transducer:
    """One transducer that feeds the output of ``first`` into ``second``."""
    arcs, todo, seen = {}, [("", "")], {("", "")}
    start = {("", ""): ""}
    while todo:
        a, b = state = todo.pop()
        for symbol in symbols:
            next_a, middle = first.step(a, symbol)
            next_b, output = second.step(b, middle)
            following = (next_a, next_b)
            arcs[start.get(state, state), symbol] = (start.get(following, following), output)
            if following not in seen:
                seen.add(following)
                todo.append(following)
    return Transducer(arcs)


SYMBOLS = (INSULT, THREAT, TARGET, NEGATION, REPORT, END)
# "kill you": the person named after a plain threat makes it an aimed one.
THREATENED = Transducer({("", THREAT): ("on", THREAT), ("on", TARGET): ("", f"aimed {THREAT}"), ("on", END): ("", END)})
GRAMMAR = compose(compose(context(REPORT, "reported", "clause"), context(NEGATION, "negated", "next"), SYMBOLS),
                  compose(context(TARGET, "aimed", "clause"), THREATENED, (*SYMBOLS, *KINDS)), SYMBOLS)


def terms(word: str) -> list[str]:
    """The word itself and its stems (marked with a star)."""
    return [word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) >= n)]


@dataclass
class ToxicityModel:
    """``lexicon``: weight per insult word or stem. ``weights``: of the match features, the bias last."""

    lexicon: dict[str, float]
    weights: np.ndarray

    def insult_weight(self, word: str) -> float:
        return max((self.lexicon.get(term, 0.0) for term in terms(word)), default=0.0)

    def features(self, text: str | None) -> np.ndarray:
        """Per kind of match, the damped sum of the matched words' weights; then the same per 100 words."""
        words = WORD.findall((text or "").lower())
        symbol = {word: (INSULT, weight) for word in set(words) if (weight := self.insult_weight(word))}
        totals = np.zeros(len(KINDS))
        if symbol or not THREATS.isdisjoint(words):
            for names, kind in CLASSES:
                symbol |= {word: (kind, 1.0) for word in names if word not in symbol}
            symbol |= {mark: (END, 0.0) for mark in ".!?;\n"}
            state = ""
            for found, weight in filter(None, map(symbol.get, words)):
                state, output = GRAMMAR.step(state, found)
                if output in KINDS:
                    totals[KINDS.index(output)] += weight
        return np.concatenate([np.log1p(totals), np.log1p(100 * totals / max(50, len(words))), [1.0]])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))


def insult_lexicon(counts: pd.DataFrame, toxic_docs: int, clean_docs: int, least_evidence: float) -> dict[str, float]:
    """Words and stems that mark toxic documents, with their log odds as weights.

    ``counts`` holds term, toxic and clean: in how many documents of each class
    the term occurs. A term needs a likelihood-ratio statistic of at least
    ``least_evidence`` against an equal share in both classes.
    """
    toxic, clean = counts["toxic"].to_numpy(float), counts["clean"].to_numpy(float)
    share = (toxic + clean) / max(1, toxic_docs + clean_docs)
    part = lambda seen, expected: np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9)), 0)
    evidence = 2 * (part(toxic, toxic_docs * share) + part(clean, clean_docs * share)
                    + part(toxic_docs - toxic, toxic_docs * (1 - share)) + part(clean_docs - clean, clean_docs * (1 - share)))
    odds = np.log((toxic + 0.5) / (toxic_docs + 1)) - np.log((clean + 0.5) / (clean_docs + 1))
    keep = (evidence >= least_evidence) & (odds >= 2)
    return dict(zip(counts["term"][keep], odds[keep]))


def context_shares() -> tuple[np.ndarray, np.ndarray]:
    """How a kind's weight is made up of parts, and the least value of each part.

    Of an insult or threat, a reported and a negated one weigh something from 0 up, a
    plain one more than both together, and one aimed at a person more than a plain one. So
    the grammar's contexts count in their order, whatever the labelled documents hold.
    """
    group = np.array([[1, 1, 1, 0], [1, 1, 1, 1], [0, 1, 0, 0], [1, 0, 0, 0]])  # plain, aimed, negated, reported
    parts = np.kron(np.eye(4), group)  # insults and threats, as damped sums and per 100 words
    least = np.concatenate([[0, 0, *INSULT_STEPS, 0, 0, *THREAT_STEPS], np.zeros(8)])
    return np.block([[parts, np.zeros((16, 1))], [np.zeros((1, 16)), np.ones((1, 1))]]), np.append(least, -np.inf)


def fit_match_weights(x: np.ndarray, y: np.ndarray, l2: float = 0.05, steps: int = 60) -> np.ndarray:
    """Logistic regression by Newton steps under the order of contexts; the last column is the bias and is not shrunk."""
    shares, least = context_shares()
    x = x @ shares
    w = np.maximum(least, 0.0)
    penalty = np.full(x.shape[1], l2)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - penalty * w
        free = (w > least) | (slope > 0)
        hessian = (x[:, free] * (p * (1 - p))[:, None]).T @ x[:, free] + np.diag(penalty[free] + 1e-6)
        change = np.linalg.solve(hessian, slope[free])
        w[free] = np.maximum(least[free], w[free] + change * min(1, 2 / max(1e-9, np.abs(change).max())))
    return shares @ w


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, training, max_rows: int = 20_000,
                       least_evidence: float = 14.0) -> ToxicityModel:
    """Learn lexicon and match weights from at most ``max_rows`` labelled documents.

    Spark counts the terms and brings back those far more frequent in toxic documents;
    those that pass the evidence test make the lexicon. The sample bounds their number. Without labelled rows of both
    classes the lexicon is empty and every text gets the same score.
    """
    @F.pandas_udf("array<string>")
    def document_terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: list({term for word in set(WORD.findall(text.lower())) for term in terms(word)}))

    sample = labelled_sample(docs, labels, "toxic", training, max_rows)
    sizes = Counter({row["label"]: row["count"] for row in sample.groupBy("label").count().collect()})
    toxic = F.sum("label").cast("long")
    counts = (sample.select(F.explode(document_terms("text")).alias("term"), "label")
              .groupBy("term").agg(toxic.alias("toxic"), (F.count("*") - toxic).alias("clean"))
              .where((F.col("toxic") >= 2) & (F.col("toxic") * max(1, sizes[0.0]) > 7 * F.col("clean") * max(1, sizes[1.0])))
              .orderBy("term").toPandas())
    lexicon = insult_lexicon(counts, sizes[1.0], sizes[0.0], least_evidence)
    model = ToxicityModel(lexicon, np.zeros(2 * len(KINDS) + 1))

    @F.pandas_udf("array<double>")
    def matches(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: model.features(text).tolist())

    rows = sample.select(matches("text").alias("x"), "label").toPandas()
    if len(rows):
        model.weights = fit_match_weights(np.array(rows["x"].tolist()), rows["label"].to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, training, max_rows: int = 20_000) -> DataFrame:
    """``docs`` with a column ``toxicity_score`` from 0 to 1.

    Every whole text is scored; null and empty texts match nothing and get the
    score of a text without matches. An input column named toxicity_score is
    replaced.
    """
    model = fit_toxicity_model(docs, labels, training, max_rows)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype(float)

    return docs.withColumn("toxicity_score", score("text"))
