"""Toxicity classifier that does not react to which group a text mentions.

A logistic model over the words of a text and their beginnings is fitted with
a counterfactual penalty: in every labelled sentence that names a group, the
group's term is swapped for each other term of the same list, and the squared
change of the score is added to the loss.  A term that merely co-occurs with
abuse in the labels so loses its weight to the words that carry the abuse,
and neutral mentions stay clean.

Fitting reads a bounded sample of labelled documents; scoring is one pass
over any number of texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.text import labelled_sample, utf8, words

# Terms that name groups of people.  The first of each list is a neutral term.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys", "immigrants", "refugees", "foreigners", "muslims", "christians",
     "jews", "hindus", "buddhists", "atheists", "gays", "lesbians", "africans", "asians", "americans", "europeans"),
    ("person", "woman", "man", "girl", "boy", "immigrant", "refugee", "foreigner", "muslim", "christian", "jew",
     "hindu", "buddhist", "atheist", "lesbian", "african", "asian", "american", "european"),
    ("human", "female", "male", "gay", "straight", "bisexual", "transgender", "jewish", "catholic", "protestant",
     "black", "white", "latino", "arab", "indian", "chinese", "disabled", "deaf", "blind", "elderly", "young"),
)
MAX_TRAINING_DOCS = 20_000
MAX_FEATURES = 4_000
MIN_DOCS = 4
MIN_EVIDENCE = 25.0
COUNTERFACTUAL_WEIGHT = 10.0
_PREFIXES = range(4, 10)  # bytes

_GROUP_OF = {term.encode(): group for group in IDENTITY_TERMS for term in group}


def features(tokens: list[bytes]) -> set[bytes]:
    """The distinct words of a text and their beginnings (marked by a trailing ``*``)."""
    distinct = set(tokens)
    found = set(distinct)
    for size in _PREFIXES:
        found.update([w[:size] + b"*" for w in distinct if len(w) > size])
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature, and a bias; ``score`` gives a probability."""

    bias: float
    weights: dict[bytes, float]

    def score_tokens(self, tokens: list[bytes]) -> float:
        distinct, weights = set(tokens), self.weights
        total = sum([weights[w] for w in distinct & weights.keys()])
        for size in _PREFIXES:
            heads = {w[:size] for w in distinct if len(w) > size}
            total += sum([weights[h + b"*"] for h in heads & self._heads(size)])
        return float(1 / (1 + np.exp(-np.clip(self.bias + total, -500, 500))))

    def _heads(self, size: int) -> frozenset[bytes]:
        if "_cache" not in self.__dict__:
            object.__setattr__(self, "_cache", {})
        if size not in self._cache:
            self._cache[size] = frozenset(k[:-1] for k in self.weights if k.endswith(b"*") and len(k) == size + 1)
        return self._cache[size]

    def score(self, text: str | Column) -> Column:
        """Score column (0 to 1, higher is more toxic) of a string column; NULL scores as empty."""
        model = self

        @F.pandas_udf("double")
        def toxicity(batch: pd.Series) -> pd.Series:
            return pd.Series([model.score_tokens(words(raw)) for raw in batch], dtype="float64")

        return toxicity(utf8(text))


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for raw, label in zip(batch["text"], batch["label"]):
            seen[label].update(features(words(raw)))
    names = list(seen[0].keys() | seen[1].keys())
    yield pd.DataFrame({"feature": names, "clean": [seen[0][n] for n in names], "toxic": [seen[1][n] for n in names]})


def _rows(index: dict[bytes, int]):
    """Feature numbers of each document, and of each swap of an identity term."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept, swaps = [], []
            for raw in batch["text"]:
                tokens = words(raw)
                kept.append([index[f] for f in features(tokens) & index.keys()])
                changes = []
                for term in set(tokens) & _GROUP_OF.keys():
                    gone = {index[f] for f in features([term]) & index.keys()}
                    for other in _GROUP_OF[term]:
                        come = {index[f] for f in features([other.encode()]) & index.keys()}
                        if gone != come:
                            changes.append([*(come - gone), -1, *(gone - come)])
                swaps.append(changes)
            yield pd.DataFrame({"label": batch["label"], "features": kept, "swaps": swaps})

    return run


def fit_weights(
    rows: list[tuple[int, list[int], list[list[int]]]],
    n_features: int,
    counterfactual_weight: float = COUNTERFACTUAL_WEIGHT,
    ridge: float = 1e-4,
    steps: int = 600,
) -> tuple[float, np.ndarray]:
    """Bias and weights of the penalised logistic model, by Adam on the whole sample.

    ``rows``: label, feature numbers, and for every swap the feature numbers
    that come, then -1, then those that go.
    """
    if not rows:
        return float(np.log(1e-3)), np.zeros(n_features)
    label = np.array([r[0] for r in rows], float)
    doc = np.repeat(np.arange(len(rows)), [len(r[1]) for r in rows])
    col = np.array([f for r in rows for f in r[1]], np.int64)
    swaps = Counter(tuple(s) for r in rows for s in r[2])
    times = np.array(list(swaps.values()), float) / len(rows)
    swap, swap_col, sign = [], [], []
    for k, change in enumerate(swaps):
        at = change.index(-1)
        for position, feature in enumerate(change):
            if position != at:
                swap.append(k), swap_col.append(feature), sign.append(1.0 if position < at else -1.0)
    swap, swap_col, sign = np.array(swap, np.int64), np.array(swap_col, np.int64), np.array(sign)

    rate = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    theta = np.zeros(n_features + 1)
    theta[-1] = np.log(rate / (1 - rate))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights = theta[:-1]
        score = np.bincount(doc, weights[col], len(rows)) + theta[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -500, 500))) - label) / len(rows)
        slope = np.append(np.bincount(col, error[doc], n_features) + ridge * weights, error.sum())
        if len(swap):
            change = np.bincount(swap, sign * weights[swap_col], len(times))
            slope[:-1] += 2 * counterfactual_weight * np.bincount(swap_col, sign * (times * change)[swap], n_features)
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        theta -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return float(theta[-1]), theta[:-1]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_docs: int = MAX_TRAINING_DOCS,
    max_features: int = MAX_FEATURES,
    counterfactual_weight: float = COUNTERFACTUAL_WEIGHT,
) -> ToxicityModel:
    """Fit the classifier on at most ``max_docs`` labelled documents.

    ``labels`` holds the id and a 0/1 label; rows with a NULL id or label are
    ignored and of repeated ids the higher label counts.  Features are those
    seen in at least ``MIN_DOCS`` documents whose likelihood ratio against
    the label reaches ``MIN_EVIDENCE``, the strongest ``max_features`` of
    them.  Without labelled documents nothing counts as toxic.
    """
    sample = labelled_sample(docs.select(id_col, text_col), labels.select(id_col, label_col), id_col, label_col, max_docs)
    sample = sample.select(utf8(text_col).alias("text"), F.least(F.greatest("label", F.lit(0)), F.lit(1)).alias("label"))
    totals = sample.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")).first()
    n1 = float(totals["toxic"] or 0)
    n0 = totals["n"] - n1

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    uses = F.col("toxic") + F.col("clean")
    rest = F.lit(n0 + n1) - uses
    evidence = 2 * (
        part(F.col("toxic"), uses * n1 / (n0 + n1 or 1))
        + part(F.col("clean"), uses * n0 / (n0 + n1 or 1))
        + part(n1 - F.col("toxic"), rest * n1 / (n0 + n1 or 1))
        + part(n0 - F.col("clean"), rest * n0 / (n0 + n1 or 1))
    )
    strongest = (
        sample.mapInPandas(_count_features, "feature binary, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(uses >= MIN_DOCS)
        .select("feature", evidence.alias("evidence"))
        .where(F.col("evidence") >= MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
        .collect()
    )
    index = {bytes(r["feature"]): k for k, r in enumerate(strongest)}
    rows = sample.mapInPandas(_rows(index), "label int, features array<int>, swaps array<array<int>>").collect()
    bias, weights = fit_weights([tuple(r) for r in rows], len(index), counterfactual_weight)
    return ToxicityModel(bias, {f: float(weights[k]) for f, k in index.items()})
