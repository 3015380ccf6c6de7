"""Shared text helpers of the corpus operators.

Texts travel as UTF-8 bytes: the byte tables below lower-case A-Z and blank
every ASCII character that is not a letter or a digit, so a word is a run of
letters, digits and non-ASCII characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _word_table() -> bytes:
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for kept in b"0123456789abcdefghijklmnopqrstuvwxyz":
        table[kept] = kept
    for upper in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ":
        table[upper] = upper + 32
    return bytes(table)


WORD_TABLE = _word_table()


def words(raw: bytes | None) -> list[bytes]:
    """The normalised words of a UTF-8 text, in order; NULL has none."""
    return raw.translate(WORD_TABLE).split() if raw else []


def split_words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The words between white space: the distinct ones, and for every word its number among them and its text's."""
    lists = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).cast(pa.large_string(), safe=False))
    found = lists.flatten().dictionary_encode()
    vocabulary = found.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
    word, text = found.indices.to_numpy(), pc.list_parent_indices(lists).to_numpy()
    if b"" in vocabulary:  # white space at an end of a text leaves an empty word there
        filled = word != vocabulary.index(b"")
        word, text = word[filled], text[filled]
    return vocabulary, word, text


def utf8(column: str | Column) -> Column:
    """The UTF-8 bytes of a string column, as the Python side of an operator reads them."""
    return (F.col(column) if isinstance(column, str) else column).cast("binary")


def fold(id_column: str | Column, folds: int) -> Column:
    """The fold of a row: crc32 of its id written as text, modulo ``folds``."""
    return F.crc32((F.col(id_column) if isinstance(id_column, str) else id_column).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, label_col: str, limit: int) -> DataFrame:
    """About ``limit`` labelled documents: id, text column and ``label``.

    The sample is the labelled ids of smallest hash, so it depends on the
    labels only.  Being at most ``limit`` ids, it is broadcast to the scan of
    ``docs`` and no text is shuffled.
    """
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(id_col)
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64(id_col), id_col)
        .limit(limit)
    )
    return docs.join(F.broadcast(chosen), id_col)


# --- hashes of word runs -------------------------------------------------------

_RATIO = 0x9E3779B97F4A7C15
_RATIO_INVERSE = pow(_RATIO, -1, 1 << 64)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20170101)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {r: np.ones(1, np.uint64) for r in (_RATIO, _RATIO_INVERSE)}
_BLOCK_WORDS = 8192


def _power(ratio: int, size: int) -> np.ndarray:
    if len(_powers[ratio]) < size:
        grown = np.full(1 << (size - 1).bit_length(), ratio, np.uint64)
        grown[0] = 1
        _powers[ratio] = np.multiply.accumulate(grown)
    return _powers[ratio][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def byte_codes(raw: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For every place in ``raw``, the hash of the bytes from ``first`` up to before it."""
    sums = _running_sums(raw)
    return (sums[:-1] - sums[first]) * _power(_RATIO_INVERSE, len(raw))[first]


def _running_sums(raw: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[raw] * _power(_RATIO, len(raw)), out=sums[1:])
    return sums


def word_codes(tokens: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    raw = np.frombuffer(b"".join(tokens), np.uint8)
    end, sums = np.cumsum(sizes), _running_sums(raw)
    first = end - sizes
    return mix((sums[end] - sums[first]) * _power(_RATIO_INVERSE, len(raw) + 1)[first])


def run_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` neighbouring values; there must be so many."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(_RATIO, len(codes)), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * _power(_RATIO_INVERSE, len(codes))[: len(codes) - size + 1])


def shingles(tokens: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of every run of ``size`` words.

    A text of fewer words, but not none, has one shingle of all of them.
    Each run is hashed as a polynomial over its bytes, taken from running
    sums over a block of words, so the work is one pass over the bytes.
    """
    if not tokens:
        return np.empty(0, np.uint64)
    size = min(size, len(tokens))
    parts = []
    for first in range(0, len(tokens) - size + 1, _BLOCK_WORDS):
        raw = np.frombuffer(b" ".join(tokens[first : first + _BLOCK_WORDS + size - 1]), np.uint8)
        gaps = np.flatnonzero(raw == 32)
        starts = np.concatenate(([0], gaps + 1))
        ends = np.concatenate((gaps, [len(raw)]))
        sums = _running_sums(raw)
        begin, end = starts[: len(starts) - size + 1], ends[size - 1 :]
        parts.append((sums[end] - sums[begin]) * _power(_RATIO_INVERSE, len(raw))[begin])
    return np.unique(mix(np.concatenate(parts)))
