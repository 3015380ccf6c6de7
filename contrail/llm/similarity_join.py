"""Near-duplicate join of documents: word-shingle Jaccard over a MinHash LSH forest.

Every distinct text gets a signature of ``trees * max_depth`` minimum hashes.
Each tree is a prefix trie over its own ``max_depth`` hashes, held as a sorted
array.  Texts whose signatures share a long prefix in any tree are
candidates; the prefix is shortened level by level until the expected share
of found pairs, at the similarity threshold, reaches the target recall.
Every candidate pair is then verified on its full shingle sets.

Scale:

* Equal texts are folded first, so a group of copies costs one signature.
* Buckets of equal prefixes only give one edge per member, towards the
  smallest member.  Their connected components hold every candidate pair.
* Components are verified in cells of about ``CELL_TEXTS`` texts.  A larger
  component is cut into hash blocks and every pair of blocks is a cell, so
  no task sees an unbounded group.  A cell returns one row per text (its
  links and its local group), never the pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.text import shingles, utf8, words
from contrail.operators.graph import checkpointed, connected_components, few_edges

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 20
MAX_DEPTH = 8
TARGET_RECALL = 0.999
CELL_TEXTS = 512
_HASHES = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 63, TREES * MAX_DEPTH, dtype=np.uint64) * 2 + 1
_COLUMNS = 4096


def stopping_depth(similarity: float, trees: int = TREES, target: float = TARGET_RECALL) -> int:
    """The longest prefix at which pairs of ``similarity`` are found with probability ``target``.

    A pair shares a prefix of d hashes in one tree with probability
    similarity ** d, hence in any tree with 1 - (1 - similarity ** d) ** trees.
    """
    depth = MAX_DEPTH
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < target:
        depth -= 1
    return depth


def signature(hashes: np.ndarray) -> np.ndarray:
    """The minimum of every hash function over a shingle set: one row per tree."""
    low = np.full(len(_HASHES), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 1024):
        np.minimum(low, np.multiply.outer(hashes[at : at + 1024], _HASHES).min(axis=0), out=low)
    return (low >> np.uint64(32)).reshape(TREES, MAX_DEPTH)


def _prefixes(sig: np.ndarray, depth: int) -> np.ndarray:
    """One 64-bit key per tree for the first ``depth`` hashes."""
    key = np.arange(1, len(sig) + 1, dtype=np.uint64)
    for level in range(depth):
        key = (key ^ sig[:, level]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key.view(np.int64)


def _sketch(depth: int, size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, tries = [], []
            for raw in batch["text"]:
                tokens = words(raw)
                keys.append(hashlib.md5(b" ".join(tokens)).digest() if tokens else None)
                tries.append(_prefixes(signature(shingles(tokens, size)), depth) if tokens else None)
            yield pd.DataFrame({"id": batch["id"], "doc": batch["doc"], "content": keys, "tries": tries})

    return run


def _candidate_pairs(sigs: np.ndarray, depth: int) -> np.ndarray:
    """Which pairs share a prefix of at least ``depth`` in any tree, as an n x n mask.

    Each tree's signatures are sorted, so texts below one trie node are
    neighbours.
    """
    found = np.zeros((len(sigs), len(sigs)), bool)
    for tree in range(sigs.shape[1]):
        order = np.lexsort(sigs[:, tree, depth - 1 :: -1].T)
        ranked = sigs[order, tree, :depth]
        breaks = np.flatnonzero((ranked[1:] != ranked[:-1]).any(axis=1)) + 1
        for node in np.split(order, breaks):
            if len(node) > 1:
                found[np.ix_(node, node)] = True
    return found


def _overlaps(sets: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Exact sizes of the shared shingle sets of the given pairs."""
    if len(pairs) <= 4 * len(sets):
        return np.array([len(np.intersect1d(sets[a], sets[b], assume_unique=True)) for a, b in pairs], np.int64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1  # a shingle of one text adds to no overlap
    rank = np.cumsum(uses > 1) - 1
    owner, column = owner[shared], rank[column[shared]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, (low, low + _COLUMNS))
        table = np.zeros((len(sets), _COLUMNS), np.float32)
        table[owner[a:b], column[a:b] - low] = 1
        total += table @ table.T
    return total[pairs[:, 0], pairs[:, 1]].astype(np.int64)


def _verify(similarity: float, depth: int, size: int):
    def component(ids, blocks, copies, texts) -> pd.DataFrame:
        sets = [shingles(words(raw), size) for raw in texts]
        found = np.triu(_candidate_pairs(np.stack([signature(s) for s in sets]), depth), 1)
        if blocks.min() != blocks.max():  # pairs inside a block belong to that block's own cell
            found &= blocks[:, None] != blocks[None, :]
        lengths = np.array([len(s) for s in sets])
        found &= np.minimum.outer(lengths, lengths) >= similarity * np.maximum.outer(lengths, lengths) - 1e-9
        pairs = np.argwhere(found)
        if len(pairs):
            shared = _overlaps(sets, pairs)
            union = lengths[pairs[:, 0]] + lengths[pairs[:, 1]] - shared
            pairs = pairs[shared >= similarity * union - 1e-9]
        texts_linked = np.bincount(pairs.ravel(), minlength=len(ids))
        docs_linked = np.bincount(pairs[:, 0], copies[pairs[:, 1]], len(ids)) + np.bincount(
            pairs[:, 1], copies[pairs[:, 0]], len(ids)
        )
        group = ids.copy()
        while len(pairs):  # smallest id of each local group
            low = np.minimum(group[pairs[:, 0]], group[pairs[:, 1]])
            before = group.copy()
            np.minimum.at(group, pairs[:, 0], low)
            np.minimum.at(group, pairs[:, 1], low)
            if (group == before).all():
                break
        return pd.DataFrame(
            {"id": ids, "parent": group, "texts": texts_linked, "docs": docs_linked.astype(np.int64)}
        )

    def run(cell: pd.DataFrame) -> pd.DataFrame:
        parts = [
            component(*(part[c].to_numpy() for c in ("id", "block", "copies", "text")))
            for _, part in cell.groupby("component", sort=False)
        ]
        return pd.concat(parts)

    return run


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """One row per document with its near-duplicate class and number of links.

    Two documents are linked if the Jaccard similarity of their sets of
    ``shingle_words``-word shingles is at least ``similarity``; a class is a
    connected group of links.  Returns

    * the id column,
    * ``class_id``: smallest id of the class,
    * ``text_id``: smallest id among documents of equal words,
    * ``n_links``: other documents linked to this one, copies included,
    * ``n_similar_texts``: different texts linked to this one.

    Documents without words (NULL, empty or only punctuation) are linked to
    nothing and form a class of their own.  Ids are integers; rows without an
    id are left out.  Rows that repeat an id and its words count once; with
    other words they are documents of their own.
    Other columns of ``docs`` are not read.
    """
    depth = stopping_depth(similarity, target=target_recall)
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), utf8(text_col).alias("text"))
    rows = rows.withColumn("id", F.xxhash64("doc", "text"))  # ids may repeat with different texts
    sketches = checkpointed(
        rows.mapInPandas(_sketch(depth, shingle_words), "id long, doc long, content binary, tries array<long>").dropDuplicates(
            ["doc", "content"]
        )
    )
    texts = checkpointed(
        sketches.where("content is not null")
        .groupBy("content")
        .agg(F.min("id").alias("text_id"), F.min("doc").alias("first_doc"), F.count(F.lit(1)).alias("copies"), F.min("tries").alias("tries"))
    )
    nodes = texts.select("text_id", F.posexplode("tries").alias("tree", "prefix"))
    buckets = nodes.groupBy("tree", "prefix").agg(F.min("text_id").alias("dst"), F.max("text_id").alias("_last"))
    candidates = nodes.join(buckets.where("dst < _last"), ["tree", "prefix"]).where("text_id > dst")
    members = connected_components(few_edges(candidates, "text_id", "dst")).withColumnRenamed("node", "text_id")
    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / CELL_TEXTS).cast("int").alias("blocks"))
    cells = (
        members.join(sizes, "component")
        .join(texts.select("text_id", "copies"), "text_id")
        .withColumn("block", F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    bins = max(1, members.count() * 2 // CELL_TEXTS)
    cells = cells.select(
        F.col("text_id").alias("id"),
        "component",
        "block",
        "copies",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(F.col("component")).alias("a"),
        F.when(F.col("blocks") == 1, F.lit(-1)).otherwise(F.least("block", "other")).alias("b"),
        F.greatest("block", "other").alias("c"),
    )
    verified = checkpointed(
        rows.dropDuplicates(["id"]).join(cells, "id")
        .groupBy("a", "b", "c")
        .applyInPandas(_verify(similarity, depth, shingle_words), "id long, parent long, texts long, docs long")
    )
    classes = connected_components(few_edges(verified.where("id != parent"), "id", "parent"))
    links = verified.groupBy(F.col("id").alias("text_id")).agg(F.sum("texts").alias("texts"), F.sum("docs").alias("docs"))
    by_text = (
        texts.select("content", "text_id", "first_doc", "copies")
        .join(links, "text_id", "left")
        .join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
    )
    named = by_text.where("component is not null").groupBy("component").agg(F.min("first_doc").alias("class_doc"))
    return (
        sketches.select("doc", "content")
        .join(by_text.join(named, "component", "left"), "content", "left")
        .select(
            F.col("doc").alias(id_col),
            F.coalesce("class_doc", "first_doc", "doc").alias("class_id"),
            F.coalesce("first_doc", "doc").alias("text_id"),
            (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("docs", F.lit(0))).alias("n_links"),
            F.coalesce("texts", F.lit(0)).cast("long").alias("n_similar_texts"),
        )
    )
