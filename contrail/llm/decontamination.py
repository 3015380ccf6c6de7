"""Benchmark decontamination: find test questions and answers inside documents.

Every item is cut into windows of consecutive words.  All windows form one
Aho-Corasick automaton, and each document is scanned once, whatever the
number of items.  Matches are mapped back to word numbers and to character
offsets of the original text.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.text import utf8, words

WINDOW_WORDS = 10
# Items are held by every Python worker, a window costing about a kilobyte;
# a larger benchmark is scanned for in blocks of this many bytes of text.
MAX_AUTOMATON_BYTES = 2_000_000
HITS = "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_automata: dict[str, ahocorasick.Automaton] = {}


def build_automaton(items: list[tuple[str | None, bytes]], window: int = WINDOW_WORDS) -> ahocorasick.Automaton:
    """Automaton over the windows of the items; each match gives (words, item ids).

    An item of fewer than ``window`` words, but not none, is one window.
    """
    owners: dict[str, tuple[int, set[str]]] = {}
    for item, raw in items:
        tokens = words(raw)
        size = min(window, len(tokens))
        for at in range(len(tokens) - size + 1 if size else 0):
            key = f" {b' '.join(tokens[at : at + size]).decode('latin-1')} "
            owners.setdefault(key, (size, set()))[1].update(() if item is None else (item,))
    automaton = ahocorasick.Automaton()
    for key, value in owners.items():
        automaton.add_word(key, value)
    if owners:
        automaton.make_automaton()
    return automaton


def scan(automaton: ahocorasick.Automaton, raw: bytes | None) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, runs of hit words (first, past the last) and item ids found."""
    tokens = words(raw)
    if not tokens or not len(automaton):
        return len(tokens), [], set()
    line = f" {b' '.join(tokens).decode('latin-1')} "
    found = list(automaton.iter(line))
    if not found:
        return len(tokens), [], set()
    gaps, at = [], line.find(" ")
    while at >= 0:
        gaps.append(at)
        at = line.find(" ", at + 1)
    runs: list[tuple[int, int]] = []
    for first, past in sorted((bisect_left(gaps, end) - size, bisect_left(gaps, end)) for end, (size, _) in found):
        if runs and first <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(past, runs[-1][1]))
        else:
            runs.append((first, past))
    return len(tokens), runs, set().union(*(ids for _, (_, ids) in found))


def _spans(raw: bytes, runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Character offsets, end exclusive, of runs of words in the original text."""
    places = [m.span() for m in _WORD.finditer(raw.decode("utf-8", "surrogateescape"))]
    return [{"start": places[first][0], "end": places[past - 1][1]} for first, past in runs]


def _matches(items: Broadcast, window: int, text: Column) -> Column:
    key = uuid.uuid4().hex  # a worker builds each automaton once

    @F.pandas_udf(HITS)
    def benchmark_hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if key not in _automata:
            _automata.clear()
            _automata[key] = build_automaton(items.value, window)
        automaton = _automata[key]
        for batch in batches:
            rows = []
            for raw in batch:
                n_words, runs, ids = scan(automaton, raw)
                rows.append((n_words, sum(b - a for a, b in runs), sorted(ids), _spans(raw, runs) if runs else []))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])

    return benchmark_hits(utf8(text))


def _item_blocks(items: DataFrame, item_col: str, text_col: str, max_bytes: int) -> Iterator[Broadcast]:
    """The items' ids and texts as broadcasts of bounded size, at least one."""
    context = items.sparkSession.sparkContext
    block: list[tuple[str | None, bytes]] = []
    size = sent = 0
    for item, text in items.select(F.col(item_col).cast("string"), utf8(text_col)).where(F.col(text_col).isNotNull()).toLocalIterator():
        block.append((item, bytes(text)))
        size += len(text)
        if size >= max_bytes:
            yield context.broadcast(block)
            block, size, sent = [], 0, sent + 1
    if block or not sent:
        yield context.broadcast(block)


def _merged(text: Column, spans: Column) -> Column:
    """Word count and union of the spans that several blocks of items found in one text."""

    @F.pandas_udf("n_hit long, spans array<struct<start: long, end: long>>")
    def merge(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for raw, hits in zip(texts, found):
            text = raw.decode("utf-8", "surrogateescape") if len(hits) else ""
            places = [m.span() for m in _WORD.finditer(text)]
            hit = np.zeros(len(places) + 1, np.int64)
            for span in hits:
                hit[bisect_left(places, (span["start"],)) : bisect_left(places, (span["end"],))] = 1
            edges = np.flatnonzero(np.diff(np.append(0, hit)))
            runs = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(edges[::2], edges[1::2])]
            rows.append((int(hit.sum()), runs))
        return pd.DataFrame(rows, columns=["n_hit", "spans"])

    return merge(utf8(text), spans)


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    into: str = "contamination",
    window: int = WINDOW_WORDS,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """``docs`` with one more struct column ``into`` about the benchmark text in each row:

    ``n_words``, ``n_hit`` (words inside any occurring window), ``item_ids``
    (distinct ids, as strings, sorted) and ``spans`` (start and end character
    of each run of hit words in the original text).

    A NULL text has no words.  Items without words match nothing; an item
    without an id marks words but is not listed.  All other columns of
    ``docs`` are kept; one named like ``into`` is replaced.  A benchmark
    above ``max_automaton_bytes`` is matched in blocks and the blocks' word
    runs are merged.
    """
    blocks = _item_blocks(items, item_col, item_text_col, max_automaton_bytes)
    found = {f"_{into}_{k}": _matches(block, window, F.col(text_col)) for k, block in enumerate(blocks)}
    parts = [F.col(name) for name in found]
    hits = parts[0] if len(parts) == 1 else _merged(F.col(text_col), F.flatten(F.array(*[p["spans"] for p in parts])))
    ids = F.array_sort(F.array_distinct(F.flatten(F.array(*[p["items"] for p in parts]))))
    return (
        docs.withColumns(found)
        .withColumn(
            into,
            F.struct(
                parts[0]["n_words"].alias("n_words"), hits["n_hit"].alias("n_hit"), ids.alias("item_ids"), hits["spans"].alias("spans")
            ),
        )
        .drop(*found)
    )
