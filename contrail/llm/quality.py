"""Document quality by attention over passages, learned from document labels.

A text is cut into passages of ``PASSAGE_WORDS`` words.  Each passage is
encoded, gated attention weighs the passages of a document, and a logistic
layer scores the weighted mean of their encodings.  Labels exist for whole
documents only; the attention learns which passages decide them.

Fitting reads a bounded sample of labelled documents; scoring is one pass
over any number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.text import labelled_sample, utf8

PASSAGE_WORDS = 64
MAX_TRAINING_DOCS = 6_000
HIDDEN = 12
_WIDE = 64  # classes of the bytes of other characters
_CLASSES = 128 + _WIDE
N_FEATURES = _CLASSES + 3


def _classes(raw: np.ndarray) -> np.ndarray:
    """The class of every byte: itself if ASCII, else a hash of it and the byte before it in its character."""
    before = np.where(raw < 0xC0, np.roll(raw, 1), 0).astype(np.uint32)
    mixed = (before << np.uint32(8) | raw) * np.uint32(0x9E3779B1) >> np.uint32(26)
    return np.where(raw < 128, raw, 128 + mixed)


def passages(raw: bytes | None) -> np.ndarray:
    """One row per passage: how often each character occurs per word, and how words repeat.

    The last three columns are the share of repeated words, the number of
    words and the mean word length, the latter two as logarithms.  A text
    without words is one passage of zeros.
    """
    tokens = (raw or b"").split()
    if not tokens:
        return np.zeros((1, N_FEATURES), np.float32)
    groups = [tokens[at : at + PASSAGE_WORDS] for at in range(0, len(tokens), PASSAGE_WORDS)]
    joined = [b"".join(group) for group in groups]
    codes = _classes(np.frombuffer(b"".join(joined), np.uint8))
    sizes = np.array([len(j) for j in joined])
    n_words = np.array([len(group) for group in groups])
    counts = np.bincount(np.repeat(np.arange(len(groups)) * _CLASSES, sizes) + codes, minlength=len(groups) * _CLASSES)
    distinct = np.array([len(set(group)) for group in groups])
    return np.column_stack(
        (
            np.sqrt(counts.reshape(-1, _CLASSES) / n_words[:, None]),
            1 - distinct / n_words,
            np.log(n_words),
            np.log(sizes / n_words),
        )
    ).astype(np.float32)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


@dataclass(frozen=True)
class QualityModel:
    """Encoder, attention and output weights; ``score`` gives a probability."""

    mean: np.ndarray
    scale: np.ndarray
    params: dict[str, np.ndarray]

    def forward(self, rows: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of documents whose passages start at the rows ``first``."""
        p = self.params
        sizes = np.diff(np.append(first, len(rows)))
        x = np.clip((rows - self.mean) / self.scale, -8, 8)
        hidden = np.tanh(x @ p["encode"] + p["encode_bias"])
        view, gate = np.tanh(hidden @ p["view"]), _sigmoid(hidden @ p["gate"])
        energy = (view * gate) @ p["attend"]
        weight = np.exp(energy - np.repeat(np.maximum.reduceat(energy, first), sizes))
        weight /= np.repeat(np.add.reduceat(weight, first), sizes)
        pooled = np.add.reduceat(weight[:, None] * hidden, first)
        score = _sigmoid(pooled @ p["out"] + p["out_bias"])
        return {"x": x, "hidden": hidden, "view": view, "gate": gate, "weight": weight, "pooled": pooled, "score": score}

    def score(self, text: str | Column) -> Column:
        """Score column (0 to 1, higher is better) of a string column; NULL scores as empty."""
        model = self

        @F.pandas_udf("double")
        def quality(batch: pd.Series) -> pd.Series:
            scores = []
            for at in range(0, len(batch), 256):
                parts = [passages(raw) for raw in batch.iloc[at : at + 256]]
                first = np.cumsum([0, *(len(p) for p in parts[:-1])])
                scores.append(model.forward(np.concatenate(parts), first)["score"])
            return pd.Series(np.concatenate(scores) if scores else [], dtype="float64")

        return quality(utf8(text))


def fit_attention(
    documents: list[np.ndarray], labels: np.ndarray, steps: int = 1500, batch_docs: int = 256, ridge: float = 1e-4
) -> QualityModel:
    """Fit the network on passage rows per document and 0/1 labels, by mini-batch Adam."""
    rng = np.random.Generator(np.random.PCG64(11))
    every = np.concatenate(documents) if documents else np.zeros((1, N_FEATURES), np.float32)
    shape = {"encode": (N_FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "view": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
             "attend": (HIDDEN,), "out": (HIDDEN,), "out_bias": ()}
    params = {k: rng.normal(0, 0.0 if "bias" in k else 1 / np.sqrt(s[0]), s) for k, s in shape.items()}
    model = QualityModel(every.mean(0), np.maximum(every.std(0), 0.02), params)
    if not documents:
        params["out"] = np.zeros(HIDDEN)
        return model
    moments = {k: (np.zeros(s), np.zeros(s)) for k, s in shape.items()}
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(documents), min(batch_docs, len(documents)))
        parts = [documents[k] for k in chosen]
        first = np.cumsum([0, *(len(p) for p in parts[:-1])])
        sizes = np.array([len(p) for p in parts])
        f = model.forward(np.concatenate(parts), first)
        error = (f["score"] - labels[chosen]) / len(chosen)
        pooled = np.repeat(error[:, None] * params["out"], sizes, axis=0)  # slope at each passage's pooled encoding
        hidden = f["weight"][:, None] * pooled
        along = (pooled * f["hidden"]).sum(1)
        energy = f["weight"] * (along - np.repeat(np.add.reduceat(f["weight"] * along, first), sizes))
        view = energy[:, None] * params["attend"] * f["gate"] * (1 - f["view"] ** 2)
        gate = energy[:, None] * params["attend"] * f["view"] * f["gate"] * (1 - f["gate"])
        hidden = (hidden + view @ params["view"].T + gate @ params["gate"].T) * (1 - f["hidden"] ** 2)
        slopes = {
            "encode": f["x"].T @ hidden, "encode_bias": hidden.sum(0), "view": f["hidden"].T @ view,
            "gate": f["hidden"].T @ gate, "attend": (f["view"] * f["gate"]).T @ energy,
            "out": f["pooled"].T @ error, "out_bias": error.sum(),
        }
        rate = 0.01 * min(1.0, 3 * (1 - step / (steps + 1)))
        for k, slope in slopes.items():
            slope = slope + ridge * params[k]
            m, v = moments[k]
            moments[k] = m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
            params[k] = params[k] - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame(
            {"label": batch["label"], "rows": [passages(raw).astype(np.float16).tobytes() for raw in batch["text"]]}
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_docs: int = MAX_TRAINING_DOCS,
) -> QualityModel:
    """Fit the model on at most ``max_docs`` labelled documents (whole texts).

    ``labels`` holds the id and a 0/1 label; rows with a NULL id or label are
    ignored and of repeated ids the higher label counts.  Without labelled
    documents the model scores every text 0.5.
    """
    sample = labelled_sample(docs.select(id_col, text_col), labels.select(id_col, label_col), id_col, label_col, max_docs)
    rows = sample.select(utf8(text_col).alias("text"), "label").mapInPandas(_encode, "label int, rows binary").collect()
    documents = [np.frombuffer(r["rows"], np.float16).reshape(-1, N_FEATURES).astype(np.float32) for r in rows]
    return fit_attention(documents, np.clip(np.array([r["label"] for r in rows], float), 0, 1))
