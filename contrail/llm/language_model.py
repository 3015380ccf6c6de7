"""Language-model scores of documents by logistic context mixing over bits.

A text is coded as its lower-cased words and an end mark.  Every word is
coded bit by bit: several predictors, each with counts for a hashed context
(the word so far, in texts of this kind and in all texts; the last one to
three characters), give a probability for the next bit.  They are combined
in the logistic domain by weights that are picked by how often the context
was seen, and the weights are learned online, each bit being predicted
before it is learned from.  Two last steps adapt the chance of a word to where it
stands: words that often follow the word before it become likelier, and so do
words that the document has used.

The bit predictors see nothing beyond the word and the kind of text, so they run
once per distinct word.  What follows what is counted for classes of words, told
by their hashes.  Counting words and adding up documents are plain aggregations
and joins.  Words above
a fixed share of the corpus, whose number that share bounds, are looked up in
memory; the others are joined, and none of them is a hot key.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from copy import copy

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.text import byte_codes, mix, split_words, utf8, word_codes
from contrail.operators.graph import checkpointed

KINDS = 16  # kinds of text, told apart by their commonest non-ASCII letter
FREQUENT_SHARE = 2e-6  # words of at least this share of all tokens are held in memory: at most 1 / share
WORDS_PER_GROUP = 50_000
LEARNED_AT_ONCE = 2_000  # words after which the mixing weights are corrected
MEMORY = 400.0  # words of a document that weigh as much as the corpus in its own model
CLASSES = 1024  # of words, to count which follow each other
FOLLOWERS = 1000.0  # words seen behind a class that weigh as much as the word's chance anywhere
BLOCK_BYTES = 4_000_000  # text taken apart at once
RESULT_PARTS = 64  # tables of counts reach the driver in pieces below 1 MB, which it need not fetch from executors
_SHORT = 4  # contexts of fewer characters are counted in shared tables, longer ones within a group of words
_PREFIX_BITS, _RECENT_BITS = 20, 18
_SLICE = 20_000
_COUNTER_WORDS = 300_000
_LETTER = re.compile(rb"[\xc2-\xf4][\x80-\xbf]+")
_GATES = 8
_INPUTS = 6
_NODE = np.uint64(0x9E3779B97F4A7C15)
END = b""  # the end of a text, coded as a word without letters


def kind_of(raw: bytes) -> int:
    """Kind of a text: 0 if nearly all ASCII, else by its commonest non-ASCII letter."""
    letters = Counter(_LETTER.findall(raw))
    if not letters or sum(letters.values()) * 100 < len(raw):
        return 0
    best = max(letters.items(), key=lambda item: (item[1], item[0]))[0]
    return 1 + sum(best) % (KINDS - 1)


def tokens(raw: bytes) -> list[bytes]:
    """Words between white space, A-Z in lower case, and the end mark."""
    return [*raw.lower().split(), END]


def _classes(words: list[bytes]) -> np.ndarray:
    return (word_codes(words) % np.uint64(CLASSES)).astype(np.int64)


class _Tokens:
    """The tokens of several texts, with the class of each and of the one before it."""

    def __init__(self, texts: list[bytes]):
        vocabulary, word, text = split_words([raw.lower() for raw in texts])
        ends = np.searchsorted(text, np.arange(len(texts)), "right")
        self.vocabulary = [*vocabulary, END]
        self.word = np.insert(word.astype(np.int64), ends, len(vocabulary))
        self.text = np.insert(text.astype(np.int64), ends, np.arange(len(texts)))
        classes = _classes(self.vocabulary)
        self.own = classes[self.word]
        self.before = np.append(classes[-1], self.own[:-1])  # an end mark stands before every text

    def earlier(self) -> np.ndarray:
        """How often each token's word was used before in its text."""
        key = self.text * len(self.vocabulary) + self.word
        order = np.argsort(key, kind="stable")
        key = key[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        result = np.empty(len(key), np.int64)
        result[order] = np.arange(len(key)) - np.repeat(first, np.diff(np.append(first, len(key))))
        return result


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            yield from (rows for _, rows in batch.groupby(batch["text"].str.len().cumsum() // BLOCK_BYTES, sort=False))


def _count_followers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often a word of one class follows one of another."""
    table = np.zeros(CLASSES**2, np.int64)
    for rows in _blocks(batches):
        found = _Tokens(rows["text"].tolist())
        table += np.bincount(found.before * CLASSES + found.own, minlength=CLASSES**2)
    seen = np.flatnonzero(table)
    yield pd.DataFrame({"slot": seen, "uses": table[seen]})


class _Bits:
    """All bits of a slice of words (each closed by a space) with their contexts."""

    def __init__(self, words: list[bytes], kinds: np.ndarray):
        self.symbols = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        sizes = np.array([len(w) + 1 for w in words])
        first = np.cumsum(sizes) - sizes
        self.owner = np.repeat(np.arange(len(words)), sizes)
        self.place = np.arange(len(self.symbols)) - first[self.owner]
        kind = (kinds[self.owner].astype(np.uint64) + np.uint64(1)) << np.uint64(56)
        so_far = byte_codes(self.symbols, first[self.owner])
        recent = [np.zeros(len(self.symbols), np.uint64)]
        for back in range(1, 4):
            letter = np.where(self.place >= back, np.roll(self.symbols, back), 32).astype(np.uint64)
            recent.append(recent[-1] << np.uint64(8) | letter)
        self.prefixes = (mix(so_far ^ kind), mix(so_far))
        self.recent = (mix(recent[1] | kind), mix(recent[2] | kind), mix(recent[3] | np.uint64(1 << 40)))

    def distinct(self) -> tuple[_Bits, np.ndarray]:
        """One of all symbols that follow equal letters in texts of one kind, whose predictions are equal, and each symbol's place there."""
        _, first, place = np.unique(mix(self.prefixes[0] + self.symbols * _NODE), return_index=True, return_inverse=True)
        few = copy(self)
        few.symbols, few.owner, few.place = self.symbols[first], self.owner[first], self.place[first]
        few.prefixes, few.recent = (tuple(context[first] for context in contexts) for contexts in (self.prefixes, self.recent))
        return few, place

    def each(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per bit of a symbol, highest first: the bit, and the bits before it as a context."""
        for shift in range(7, -1, -1):
            node = (self.symbols.astype(np.uint64) | np.uint64(256)) >> np.uint64(shift + 1)
            yield (self.symbols >> shift) & 1, node * _NODE


def _slot(context: np.ndarray, node: np.ndarray, bits: int) -> np.ndarray:
    return (mix(context + node) >> np.uint64(64 - bits)).astype(np.int64)


def _add(table: np.ndarray, slot: np.ndarray, bit: np.ndarray, often: np.ndarray) -> None:
    np.add.at(table.reshape(-1), 2 * slot + bit, often)  # one index: numpy's fast path


def _slices(words: np.ndarray) -> Iterator[slice]:
    for at in range(0, len(words), _SLICE):
        yield slice(at, at + _SLICE)


def _count_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bit counts of the contexts that all groups of words share."""
    prefix = np.zeros((2, 1 << _PREFIX_BITS, 2), np.float32)
    recent = np.zeros((3, 1 << _RECENT_BITS, 2), np.float32)
    for batch in batches:
        batch = batch[batch["uses"] > 0]
        words, kinds, uses = (batch[c].to_numpy() for c in ("word", "kind", "uses"))
        for part in _slices(words):
            bits = _Bits(list(words[part]), kinds[part])
            often = uses[part][bits.owner].astype(np.float32)
            short = bits.place < _SHORT
            for bit, node in bits.each():
                for table, context in zip(prefix, bits.prefixes):
                    _add(table, _slot(context[short], node[short], _PREFIX_BITS), bit[short], often[short])
                for table, context in zip(recent, bits.recent):
                    _add(table, _slot(context, node, _RECENT_BITS), bit, np.ones(len(bit), np.float32))
    flat = np.concatenate((prefix.reshape(-1, 2), recent.reshape(-1, 2)))
    seen = np.flatnonzero(flat.any(axis=1))
    yield pd.DataFrame({"slot": seen, "zeros": flat[seen, 0], "ones": flat[seen, 1]})


def _stretch(ones: np.ndarray, total: np.ndarray, prior: float) -> np.ndarray:
    return np.log((ones + prior) / (total - ones + prior))


class _Mixer:
    """Predictions for the words of one group, from shared and group-wide counts."""

    def __init__(self, shared: np.ndarray, words: np.ndarray, kinds: np.ndarray, uses: np.ndarray):
        cut = 2 << _PREFIX_BITS
        recent = shared[cut:].reshape(3, -1, 2)
        self.recent = _stretch(recent[:, :, 1], recent.sum(2), 0.2)
        self.words, self.kinds, self.uses = words, kinds, uses
        symbols = sum(max(0, len(w) + 1 - _SHORT) for w in words)
        self.bits = max(10, int(symbols * 16).bit_length())
        # One table for each prefix context: the shared counts, then those of this group.
        self.prefix = np.zeros((2, (1 << _PREFIX_BITS) + (1 << self.bits), 2), np.float32)
        self.prefix[:, : 1 << _PREFIX_BITS] = shared[:cut].reshape(2, -1, 2)
        longer = self.prefix[:, 1 << _PREFIX_BITS :]
        known = np.flatnonzero(uses > 0)
        for part in _slices(known):
            bits = _Bits(list(words[known[part]]), kinds[known[part]])
            often = uses[known[part]][bits.owner].astype(np.float32)
            long = bits.place >= _SHORT
            contexts, often = [context[long] for context in bits.prefixes], often[long]
            for bit, node in bits.each():
                for table, context in zip(longer, contexts):
                    _add(table, _slot(context, node[long], self.bits), bit[long], often)

    def inputs(self, bits: _Bits, bit: np.ndarray, node: np.ndarray, own: float):
        """Stretched predictions and weight set of every bit; ``own`` occurrences are taken out of the counts."""
        short = bits.place < _SHORT
        first = np.where(short, 0, 1 << _PREFIX_BITS)
        unused = np.where(short, 64 - _PREFIX_BITS, 64 - self.bits).astype(np.uint64)
        x, seen = np.ones((_INPUTS, len(bit)), np.float32), []
        for k, context in enumerate(bits.prefixes):
            found = self.prefix[k][(mix(context + node) >> unused).astype(np.int64) + first]
            total, ones = found[:, 0] + found[:, 1], found[:, 1]
            if own:
                total = np.maximum(total - np.float32(own), 0)
                ones = np.clip(ones - np.float32(own) * bit.astype(np.float32), 0, total)
            x[k] = _stretch(ones, total, 0.02)
            seen.append(np.minimum(np.frexp(1 + total)[1] - 1, _GATES - 1))  # whole part of the binary logarithm
        for k, context in enumerate(bits.recent):
            x[2 + k] = self.recent[k][_slot(context, node, _RECENT_BITS)]
        return x, seen[0] * _GATES + seen[1]

    def learn(self, weights: np.ndarray) -> np.ndarray:
        """Weights after one online pass over all known words, each left out of its own counts."""
        known = np.flatnonzero(self.uses > 0)
        weights = weights.copy()
        for at in range(0, len(known), LEARNED_AT_ONCE):
            rows = known[at : at + LEARNED_AT_ONCE]
            bits = _Bits(list(self.words[rows]), self.kinds[rows])
            often = self.uses[rows][bits.owner].astype(float)
            for bit, node in bits.each():
                x, gate = self.inputs(bits, bit, node, 1.0)
                error = often * (bit - _squash(_combine(x, weights, gate)))
                mass = np.bincount(gate, often, _GATES**2)
                step = np.stack([np.bincount(gate, error * column, _GATES**2) for column in x], axis=1)
                weights += 0.02 * step / np.maximum(mass, 1e-9)[:, None]
        return weights

    def log10(self, weights: np.ndarray) -> np.ndarray:
        """log10 probability of every word, given the kind of text."""
        result, weights = np.zeros(len(self.words)), weights.astype(np.float32)
        order = np.array(sorted(range(len(self.words)), key=self.words.__getitem__), np.int64)  # words that begin alike meet
        for part in _slices(order):
            whole = _Bits(list(self.words[order[part]]), self.kinds[order[part]])
            bits, place = whole.distinct()
            total = np.zeros(len(bits.symbols))
            for bit, node in bits.each():
                x, gate = self.inputs(bits, bit, node, 0.0)
                score = _combine(x, weights, gate)
                total -= np.log1p(np.exp(np.clip(np.where(bit == 1, -score, score), -80, 80)))
            result[order[part]] = np.bincount(whole.owner, total[place]) / np.log(10)
        return result


def _combine(x: np.ndarray, weights: np.ndarray, gate: np.ndarray) -> np.ndarray:
    """Weighted sum of the inputs, with the weights of each bit's set."""
    return sum(row * column[gate] for row, column in zip(x, weights.T.copy()))


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _start_weights() -> np.ndarray:
    return np.tile(np.array([0.5, 0.2, 0.1, 0.1, 0.1, 0.0]), (_GATES**2, 1))


def _learn(shared):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("order")
        mixer = _Mixer(shared.value, *(group[c].to_numpy() for c in ("word", "kind", "uses")))
        return pd.DataFrame({"weights": [mixer.learn(_start_weights()).ravel().tolist()], "words": (group["uses"] > 0).sum()})

    return run


def _score_words(shared, weights: np.ndarray):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        mixer = _Mixer(shared.value, *(group[c].to_numpy() for c in ("word", "kind", "uses")))
        total = group.groupby("word")["uses"].transform("sum")
        return pd.DataFrame(
            {
                "word": group["word"], "kind": group["kind"], "uses": group["uses"], "total": total,
                "is_first": ~group["word"].duplicated(), "log10": mixer.log10(weights), "class": _classes(group["word"].tolist()),
            }
        )

    return run


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    uses: list[Counter] = [Counter() for _ in range(2 * KINDS)]

    def flush() -> pd.DataFrame:
        frames = [
            pd.DataFrame({"word": list(c), "kind": k // 2, "uses": list(c.values()) if k % 2 else 0}) for k, c in enumerate(uses) if c
        ]
        for counter in uses:
            counter.clear()
        return pd.concat(frames)

    for batch in batches:
        for raw, learned in zip(batch["text"], batch["learned"]):
            uses[2 * kind_of(raw) + bool(learned)].update(tokens(raw))
            if sum(map(len, uses)) > _COUNTER_WORDS:
                yield flush()
    if any(uses):
        yield flush()


def _kind_codes(words: list[bytes], kinds: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word in its kind of text."""
    return mix(word_codes(words) + kinds.astype(np.uint64) * _NODE) if len(words) else np.empty(0, np.uint64)


def _code_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        code = _kind_codes(rows["word"].tolist(), rows["kind"].to_numpy()).view(np.int64)
        yield pd.DataFrame({"code": code, "uses": rows["total"].to_numpy(), "log10": rows["log10"].to_numpy()})


class _Frequent:
    """Uses and log10 probability of the frequent words of every kind of text, found by 64-bit hashes."""

    def __init__(self, codes: np.ndarray, uses: np.ndarray, log10: np.ndarray):
        order = np.argsort(codes)
        # A last entry that no word finds keeps every search inside the table.
        self.codes = np.append(codes[order], np.uint64(2**64 - 1))
        self.uses, self.log10 = np.append(uses[order], -1), np.append(log10[order], 0.0)

    def find(self, words: list[bytes], kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Uses (-1 for other words) and log10 probability."""
        codes = _kind_codes(words, kinds)
        at = np.searchsorted(self.codes, codes)
        return np.where(self.codes[at] == codes, self.uses[at], -1), self.log10[at]


class _Followers:
    """How much likelier a word gets by the word before it, whose say counts half."""

    def __init__(self, uses: np.ndarray, share: np.ndarray):
        self.uses, self.total, self.share = uses, uses.sum(1), share

    def factor(self, tokens: _Tokens, kinds: np.ndarray) -> np.ndarray:
        anywhere = self.share[kinds[tokens.text], tokens.own]
        behind = (self.uses[tokens.before, tokens.own] / anywhere + FOLLOWERS) / (self.total[tokens.before] + FOLLOWERS)
        return (1 + behind) / 2


def _score_documents(shared):
    """Sums over a document's frequent words, and every use of its other words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent, followers = shared.value
        row = TaskContext.get().partitionId() << 40
        for rows in _blocks(batches):
            texts = rows["text"].tolist()
            found, kinds = _Tokens(texts), np.array([kind_of(raw) for raw in texts])
            factor, earlier = followers.factor(found, kinds), found.earlier()
            # Every word is looked up once per kind of text.
            code = kinds[found.text] * len(found.vocabulary) + found.word
            place = np.zeros(KINDS * len(found.vocabulary), np.int64)
            place[code] = 1
            used = np.flatnonzero(place)
            place[used] = np.arange(len(used))
            kind, word = np.divmod(used, len(found.vocabulary))
            uses, log10 = (column[place[code]] for column in frequent.find([found.vocabulary[w] for w in word.tolist()], kind))
            held = uses >= 0

            def total(values: np.ndarray) -> np.ndarray:
                return np.bincount(found.text[held], values, len(texts))

            n_tokens = np.bincount(found.text, minlength=len(texts))
            rest = np.flatnonzero(~held)
            cuts = np.searchsorted(found.text[rest], np.arange(1, len(texts)))
            others = np.array(found.vocabulary, object)[found.word[rest]]
            yield pd.DataFrame(
                {
                    "id": rows["id"].to_numpy(), "learned": rows["learned"].to_numpy(), "size": rows["size"].to_numpy(),
                    "row": row + np.arange(len(texts)), "kind": kinds, "n_tokens": n_tokens,
                    "known": total(np.ones(held.sum())).astype(np.int64), "base": total(np.log10(uses[held] + 1)),
                    "fixed": total(log10[held] + np.log10(factor[held])),
                    "adapted": total(np.log10(MEMORY * 10 ** log10[held] * factor[held] + earlier[held])),
                    "divisor": np.cumsum(np.log10(MEMORY + np.arange(n_tokens.max())))[n_tokens - 1],
                    "rest": np.split(others, cuts), "rest_earlier": np.split(earlier[rest], cuts), "rest_factor": np.split(factor[rest], cuts),
                }
            )
            row += len(texts)

    return run


_SCORED = (
    "id long, learned boolean, size long, row long, kind int, n_tokens long, known long, base double, fixed double, "
    "adapted double, divisor double, rest array<binary>, rest_earlier array<long>, rest_factor array<double>"
)


def _followers(rows: DataFrame, words: DataFrame) -> _Followers:
    """Counts of neighbouring classes in the texts learned from, and the share of every class in each kind of text."""
    pairs = (
        rows.where("learned")
        .select("text")
        .mapInPandas(_count_followers, "slot int, uses long")
        .repartition(RESULT_PARTS, "slot")
        .groupBy("slot")
        .agg(F.sum("uses").cast("float").alias("uses"))
        .toPandas()
    )
    uses = np.zeros(CLASSES**2, np.float32)
    uses[pairs["slot"].to_numpy(np.int64)] = pairs["uses"]
    chances = words.groupBy("kind", "class").agg(F.sum(F.pow(F.lit(10.0), F.col("log10"))).alias("chance")).toPandas()
    share = np.zeros((KINDS, CLASSES))
    share[chances["kind"], chances["class"]] = chances["chance"]
    # Words never met have the remaining chance, and their hashes spread evenly.
    share += np.maximum(1 - share.sum(1, keepdims=True), 1e-6) / CLASSES
    return _Followers(uses.reshape(CLASSES, CLASSES), share / share.sum(1, keepdims=True))


def score_documents(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the documents where ``learn_from`` holds and score all of them.

    Returns per row: the id column; ``learned``; ``n_tokens`` (words and one
    end mark); ``n_known`` (tokens seen in learning); ``train_tokens``;
    ``base_score``, the log10 probability under add-one word counts;
    ``score``, the model's log10 probability of the text; and
    ``bits_per_byte``, its code length by the text's size (NULL if empty).

    A NULL text counts as empty.  Rows are scored one by one, also where ids
    repeat or are NULL.  Without any text to learn from, words are coded by
    untrained predictors.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(utf8(text_col), F.lit(b"")).alias("text"),
        F.coalesce(learn_from, F.lit(False)).alias("learned"),
    )
    vocabulary = checkpointed(
        rows.mapInPandas(_count_words, "word binary, kind int, uses long").groupBy("word", "kind").agg(F.sum("uses").alias("uses"))
    )
    contexts = (
        vocabulary.mapInPandas(_count_contexts, "slot int, zeros float, ones float")
        .repartition(RESULT_PARTS, "slot")
        .groupBy("slot")
        .agg(F.sum("zeros").cast("float").alias("zeros"), F.sum("ones").cast("float").alias("ones"))
        .toPandas()
    )
    shared = np.zeros(((2 << _PREFIX_BITS) + (3 << _RECENT_BITS), 2), np.float32)
    shared[contexts["slot"].to_numpy(np.int64)] = contexts[["zeros", "ones"]]
    del contexts
    shared = spark.sparkContext.broadcast(shared)

    # Words that share their first characters form a group, which so holds all counts of their longer contexts.
    groups = 1 + vocabulary.count() // WORDS_PER_GROUP
    grouped = vocabulary.withColumn("group", F.pmod(F.xxhash64(F.substring("word", 1, _SHORT)), F.lit(groups)))
    learned = (
        grouped.withColumn("order", F.xxhash64("word", "kind"))
        .groupBy("group")
        .applyInPandas(_learn(shared), "weights array<double>, words long")
        .where("words > 0")
        .select("words", F.posexplode("weights").alias("place", "weight"))
        .groupBy("place")
        .agg((F.sum(F.col("weight") * F.col("words")) / F.sum("words")).alias("weight"))
        .orderBy("place")
        .collect()
    )
    weights = np.array([r["weight"] for r in learned]).reshape(-1, _INPUTS) if learned else _start_weights()
    words = checkpointed(
        grouped.groupBy("group").applyInPandas(
            _score_words(shared, weights), "word binary, kind int, uses long, total long, is_first boolean, log10 double, class int"
        )
    )
    totals = words.agg(F.sum("uses").alias("n"), F.count_if(F.col("is_first") & (F.col("total") > 0)).alias("v")).first()
    n, v = totals["n"] or 0, totals["v"]
    shared.destroy()  # the words are stored, so no task reads the context counts again
    followers = _followers(rows, words)
    held = words.where((F.col("uses") > 0) & (F.col("uses") >= FREQUENT_SHARE * n)).select("kind", "word", "total", "log10")
    held = held.mapInPandas(_code_words, "code long, uses long, log10 double").toPandas()
    held = _Frequent(held["code"].to_numpy(np.int64).view(np.uint64), held["uses"].to_numpy(np.int64), held["log10"].to_numpy(float))
    frequent = spark.sparkContext.broadcast((held, followers))

    documents = rows.withColumn("size", F.octet_length("text").cast("long"))
    parts = checkpointed(documents.mapInPandas(_score_documents(frequent), _SCORED))
    entries = parts.select("row", "kind", F.explode(F.arrays_zip("rest", "rest_earlier", "rest_factor")).alias("entry"))
    matched = entries.select("row", "kind", F.col("entry.rest").alias("word"), "entry.rest_earlier", "entry.rest_factor").join(
        words.select("word", "kind", "total", "log10"), ["word", "kind"]
    )
    chance = F.pow(F.lit(10.0), F.col("log10")) * F.col("rest_factor")
    added = matched.groupBy("row").agg(
        F.count_if(F.col("total") > 0).alias("known2"),
        F.sum(F.log10(F.col("total") + 1)).alias("base2"),
        F.sum(F.col("log10") + F.log10("rest_factor")).alias("fixed2"),
        F.sum(F.log10(F.lit(MEMORY) * chance + F.col("rest_earlier"))).alias("adapted2"),
    )
    sums = parts.drop("rest", "rest_earlier", "rest_factor", "kind").join(added, "row", "left").fillna(0, ["known2", "base2", "fixed2", "adapted2"])
    # The kind of text is coded first; then both models of the document count half.
    corpus = F.col("fixed") + F.col("fixed2")
    own = F.col("adapted") + F.col("adapted2") - F.col("divisor")
    high = F.greatest(corpus, own)
    score = high + F.log10((F.pow(F.lit(10.0), corpus - high) + F.pow(F.lit(10.0), own - high)) / 2) - float(np.log10(KINDS))
    return sums.select(
        F.col("id").alias(id_col),
        "learned",
        "n_tokens",
        (F.col("known") + F.col("known2")).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("base2") - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"),
        score.alias("score"),
        F.when(F.col("size") > 0, -score * float(np.log2(10)) / F.col("size")).alias("bits_per_byte"),
    )
