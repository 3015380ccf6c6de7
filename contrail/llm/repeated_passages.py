"""Removal of passages that repeat anywhere in a corpus.

Every run of ``window`` words is an edge of a De Bruijn graph, leading from
its first words to its last ones.  An edge found at two places is repeated;
repeated edges that follow each other in a text are one path, and the words of
all paths are removed.

Most edges occur once and never leave their task.  Of every window one short
run of words is sampled, the one of smallest hash.  Equal windows sample equal
runs, so only windows whose sampled run is also found elsewhere are compared.

Scale:

* Equal texts are folded into one, and a text that occurs twice is repeated as
  a whole.
* A passage that many texts share is counted inside each task first; the join
  that leads repeated edges back to their texts is one that adaptive
  execution can split.
* Texts are shuffled twice, all else are numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.text import run_codes, utf8, word_codes
from contrail.operators.graph import checkpointed
from contrail.session import scratch_path

WINDOW_WORDS = 35
BLOCK_BYTES = 4_000_000  # text hashed at once
RESULT = "n_words long, n_removed long, text string, spans array<struct<start: long, length: long>>"


def _slide(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        values = pick(values[:-step], values[step:])
        reached += step
    return values


def _blocks(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Rows of a batch, about ``BLOCK_BYTES`` of text at a time."""
    part = np.cumsum([len(t) for t in batch["text"]]) // BLOCK_BYTES
    for _, rows in batch.groupby(part, sort=False):
        yield rows


class _Windows:
    """The windows of several texts: hash, sampled run, text and first word of each."""

    def __init__(self, texts: list[bytes], window: int):
        self.short = max(1, window // 3)
        self.span = window - self.short + 1
        tokens = [raw.split() for raw in texts]
        sizes = np.array([len(t) for t in tokens], np.int64)
        ends = np.cumsum(sizes)
        self.codes = word_codes([word for text in tokens for word in text]) if ends[-1] else np.empty(0, np.uint64)
        owner = np.repeat(np.arange(len(texts)), sizes)
        place = np.arange(len(owner)) - (ends - sizes)[owner]
        count = max(0, len(owner) - window + 1)
        self.whole = (place + window <= sizes[owner])[:count]  # does not run into the next text
        self.owner, self.place, self.window = owner, place, window

    def sampled(self) -> np.ndarray:
        self.runs = run_codes(self.codes, self.short)
        return _slide(np.minimum, self.runs, self.span)

    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        """Text and hash of every place whose short run some window samples."""
        if not self.whole.any():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        edge = np.zeros(self.span - 1, np.uint64)
        lowest = np.where(self.whole, self.sampled(), np.uint64(0))
        at = np.flatnonzero(_slide(np.maximum, np.concatenate((edge, lowest, edge)), self.span) == self.runs)
        return self.owner[at], self.runs[at].view(np.int64)


def _sample(window: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in _blocks(batch):
                text, code = _Windows(rows["text"].tolist(), window).samples()
                found = pd.DataFrame({"sample": code, "key": rows["key"].to_numpy()[text]})
                yield found.groupby(["sample", "key"], sort=False).size().gt(1).rename("twice").reset_index()

    return run


def _edges(window: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in _blocks(batch):
                windows = _Windows(rows["text"].tolist(), window)
                if windows.whole.any():
                    shared = np.concatenate(rows["samples"].tolist())
                    at = np.flatnonzero(windows.whole & np.isin(windows.sampled().view(np.int64), shared))
                    edge = run_codes(windows.codes, window)[at].view(np.int64)
                    yield pd.DataFrame({"edge": edge, "key": rows["key"].to_numpy()[windows.owner[at]], "place": windows.place[at]})

    return run


def _cut(window: int):
    def without(raw: bytes | None, places: np.ndarray | None, copied: bool) -> tuple:
        words = (raw or b"").split()
        if copied:
            places = np.arange(len(words) - window + 1)
        if places is None or not len(places):
            return len(words), 0, b" ".join(words).decode("utf-8", "replace"), []
        places = np.sort(places)
        first = np.append(True, places[1:] > places[:-1] + window)  # a path ends before a word that no edge covers
        starts = places[first]
        ends = np.append(places[np.flatnonzero(first)[1:] - 1], places[-1]) + window
        kept = [w for a, b in zip([0, *ends], [*starts, len(words)]) for w in words[a:b]]
        spans = [{"start": int(a), "length": int(b - a)} for a, b in zip(starts, ends)]
        return len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace"), spans

    @F.pandas_udf(RESULT)
    def run(text: pd.Series, places: pd.Series, copied: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without(*row) for row in zip(text, places, copied)], columns=["n_words", "n_removed", "text", "spans"])

    return run


def _repeated_places(docs: DataFrame, window: int) -> DataFrame:
    """First words of all repeated windows, as one array for every text that has any."""
    spark = docs.sparkSession
    samples = scratch_path(spark, "samples")
    docs.mapInPandas(_sample(window), "sample long, key long, twice boolean").write.parquet(samples)
    samples = spark.read.parquet(samples)
    shared = checkpointed(
        samples.groupBy("sample")
        .agg(F.min("key").alias("low"), F.max("key").alias("high"), F.max("twice").alias("twice"))
        .where("twice or low < high")
        .select("sample")
    )
    compared = samples.join(shared, "sample").groupBy("key").agg(F.collect_set("sample").alias("samples"))
    edges = scratch_path(spark, "edges")
    (
        docs.groupBy("key").agg(F.first("text").alias("text"))
        .join(compared, "key")
        .mapInPandas(_edges(window), "edge long, key long, place int")
        .write.parquet(edges)
    )
    edges = spark.read.parquet(edges)
    repeated = checkpointed(edges.groupBy("edge").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("edge"))
    return edges.join(repeated, "edge").groupBy("key").agg(F.collect_list("place").alias("places"))


def without_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS, into: str = "unique"
) -> DataFrame:
    """All documents without the passages of ``window`` words or more that occur twice in the corpus.

    Words are runs of characters other than ASCII white space.  A word is
    removed if it lies in a run of ``window`` words of one document that also
    starts at any other place, in the same document too; all copies go.  What
    is repeated is judged before anything is removed.

    Returns the id column and ``into``, a struct of ``n_words``, ``n_removed``,
    ``text`` (the kept words, joined by one space) and ``spans`` (first word
    and length of every removed passage).  A NULL text has no words.  Rows
    that repeat an id, or have none, are documents of their own.  Equal runs
    are told by 64-bit hashes.
    """
    rows = docs.select(F.col(id_col), utf8(text_col).alias("text")).withColumn("key", F.xxhash64("text"))
    texts = rows.where("text is not null").select("key", "text")
    copied = texts.groupBy("key").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    marks = _repeated_places(texts, window).join(copied, "key", "full").select("key", "places", F.col("copies").isNotNull().alias("copied"))
    cut = _cut(window)("text", "places", F.coalesce("copied", F.lit(False)))
    return rows.join(marks, "key", "left").select(id_col, cut.alias(into))
