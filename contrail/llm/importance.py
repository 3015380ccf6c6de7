"""Sampling documents that look like a target set.

Documents and target texts are described by hashed features, all single words
and pairs of neighbouring words.  A feature's bucket gains weight where the
target uses it more than the documents do; a document weighs the mean gain of
its features.  Noise that depends on the document's id turns the highest scores
into a weighted random draw without replacement.

The draw is a quickselect over the whole table: a few random scores serve as
pivots, one pass counts the rows before, at and behind each of them, and only
the part that holds the last drawn row is looked at again.  Drawn rows alone
are sorted and ranked, over many tasks.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.text import WORD_TABLE, utf8
from contrail.operators.graph import checkpointed

BUCKETS = 10_000
SHARE_PERCENT = 25
LEAST_WORDS = 20
PIVOTS = 16
BLOCK_BYTES = 8_000_000  # text hashed at once
_LONGEST = 64  # bytes of a second word whose place in a pair's checksum is taken from a table


def _shift_tables() -> np.ndarray:
    """For n zero bytes and each of the four bytes of a checksum, what appending them makes of it."""
    step = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    tables = np.empty((_LONGEST + 1, 4, 256), np.uint32)
    for k in range(4):
        tables[0, k] = np.arange(256, dtype=np.uint32) << np.uint32(8 * k)
    for n in range(1, _LONGEST + 1):
        before = tables[n - 1]
        tables[n] = step[before & np.uint32(255)] ^ (before >> np.uint32(8))
    return tables


_SHIFTS = _shift_tables()


def _pair_checksums(words: list[bytes], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """crc32 of ``first + b" " + second`` for pairs of word numbers, from the checksums of the words.

    The checksum of joined texts is that of the first, moved on by the length
    of the second, xor that of the second.
    """
    opened = np.array([zlib.crc32(w + b" ") for w in words], np.uint32)[first]
    alone = np.array([zlib.crc32(w) for w in words], np.uint32)[second]
    size = np.array([min(len(w), _LONGEST + 1) for w in words])[second]
    short = np.minimum(size, _LONGEST)
    moved = alone
    for k in range(4):
        moved = moved ^ _SHIFTS[short, k, opened >> np.uint32(8 * k) & np.uint32(255)]
    for at in np.flatnonzero(size > _LONGEST):
        moved[at] = zlib.crc32(words[first[at]] + b" " + words[second[at]])
    return moved


def _features(texts: list[bytes | None], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every feature, and the number of words of every text."""
    tokens = [(raw or b"").translate(WORD_TABLE).split() for raw in texts]
    sizes = np.array([len(t) for t in tokens], np.int64)
    numbers: dict[bytes, int] = {}
    word = np.array([numbers.setdefault(w, len(numbers)) for text in tokens for w in text], np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    vocabulary = list(numbers)
    if not vocabulary:
        return word, text, sizes
    alone = np.array([zlib.crc32(w) for w in vocabulary], np.uint32)[word]
    at = np.flatnonzero(text[1:] == text[:-1])
    pairs = _pair_checksums(vocabulary, word[at], word[at + 1])
    return np.concatenate((alone, pairs)) % buckets, np.concatenate((text, text[at])), sizes


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        part = np.cumsum([len(t or b"") for t in batch["text"]]) // BLOCK_BYTES
        for _, rows in batch.groupby(part, sort=False):
            yield rows


def _bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for rows in _blocks(batches):
            total += np.bincount(_features(rows["text"].tolist(), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counts = np.zeros(buckets, np.int64)
    for row in texts.mapInPandas(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's shares in the target and the source, each count raised by one."""
    s_all, t_all, buckets = float(source.sum()), float(target.sum()), len(source)
    ratios = [(t + 1.0) * (s_all + buckets) / ((s + 1.0) * (t_all + buckets)) for s, t in zip(source.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def noise(doc_id: int, seed: int) -> int:
    """Thousandths of a Gumbel variate drawn from the seed and the id."""
    drawn = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def _weigh(gains: np.ndarray, seed: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _blocks(batches):
            bucket, text, n_words = _features(rows["text"].tolist(), len(gains))
            n = np.bincount(text, minlength=len(rows))
            total = np.zeros(len(rows), np.int64)
            np.add.at(total, text, gains[bucket])
            weight = total // np.maximum(n, 1)
            random = [noise(i, seed) if known else 0 for i, known in zip(rows["id"].tolist(), rows["known"])]
            yield pd.DataFrame(
                {"id": rows["id"], "known": rows["known"], "n_words": n_words, "n_features": n, "weight": weight, "score": weight + random}
            )

    return run


def _before(row: tuple) -> Column:
    """Whether a row's key, (score, id, number), comes before that of ``row``: higher scores, then lower ids first."""
    score, doc, number = row
    return (F.col("score") > score) | (
        (F.col("score") == score) & ((F.col("id") < doc) | ((F.col("id") == doc) & (F.col("number") < number)))
    )


def last_drawn(rows: DataFrame, wanted: int) -> tuple | None:
    """The key of the ``wanted``-th row; None if no row is wanted.  Keys are distinct."""
    if not wanted:
        return None
    open_rows, skipped, step = rows, 0, 0  # rows that may be the one, and how many come before all of them
    while True:
        step += 1
        pivots = open_rows.orderBy(F.xxhash64("number", F.lit(step)), "number").limit(PIVOTS).select("score", "id", "number").collect()
        pivots = sorted((tuple(p) for p in pivots), key=lambda p: (-p[0], p[1], p[2]))
        counts = open_rows.agg(*(F.count_if(_before(p)).alias(f"c{k}") for k, p in enumerate(pivots))).first()
        low = high = None
        for pivot, before in zip(pivots, counts):
            if skipped + before + 1 == wanted:
                return pivot
            if skipped + before + 1 < wanted:
                low, passed = pivot, before + 1
            elif high is None:
                high = pivot
        if high is not None:
            open_rows = open_rows.where(_before(high))
        if low is not None:
            open_rows = open_rows.where(~_before(low) & (F.col("number") != low[2]))
            skipped += passed


def _ranked(winners: DataFrame) -> DataFrame:
    """The rows with their ``rank``: sorted over many tasks, whose row counts then give each one's first rank."""
    order = [F.desc("score"), "id", "number"]
    placed = checkpointed(
        winners.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    )
    part = F.shiftright("place", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    first, total = [], 0
    for number, size in sizes:
        first.append((number, total))
        total += size
    starts = placed.sparkSession.createDataFrame(first, "part long, start long")
    within = F.col("place").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("part", part).join(F.broadcast(starts), "part").withColumn("rank", F.col("start") + within + 1)


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    share_percent: int = SHARE_PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = 7,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Every document with its weight, score and, if drawn, its rank.

    Drawn are the ``share_percent`` of the documents with at least
    ``least_words`` words that have the highest scores, ties going to the
    smaller id.  Returns the id column, ``n_words``, ``n_features``, ``weight``
    (0 without words), ``score`` and ``rank`` (from 1; NULL if not drawn).

    A NULL text has no words.  Ids are integers.  Rows without an id count
    for the weights but have no score and are never drawn; rows that repeat an
    id are documents of their own with equal noise.
    """
    texts = docs.select(utf8(text_col).alias("text"))
    gains = bucket_gains(_bucket_counts(texts, buckets), _bucket_counts(target.select(utf8(target_text_col).alias("text")), buckets))
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("id"), F.col(id_col).isNotNull().alias("known"), utf8(text_col).alias("text")
    )
    weighed = checkpointed(
        rows.mapInPandas(_weigh(gains, seed), "id long, known boolean, n_words long, n_features long, weight long, score long").withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    eligible = F.col("known") & (F.col("n_words") >= least_words)
    last = last_drawn(weighed.where(eligible), share_percent * weighed.where(eligible).count() // 100)
    drawn = F.lit(False) if last is None else eligible & (_before(last) | (F.col("number") == last[2]))
    rest = weighed.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    result = rest if last is None else _ranked(weighed.where(drawn)).select(*rest.columns).unionByName(rest)
    return result.select(
        F.when(F.col("known"), F.col("id")).alias(id_col), "n_words", "n_features", "weight", F.when(F.col("known"), F.col("score")).alias("score"), "rank"
    )
