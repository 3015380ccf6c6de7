"""Importance sampling, hard negatives and repeated passages against brute force; all inputs are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import importance
from contrail.llm.hard_negatives import hard_negatives
from contrail.llm.importance import importance_sample
from contrail.llm.jobs import benchmark_like_documents, documents_without_repeats, mined_negatives
from contrail.llm.repeated_passages import without_repeats

DOCS = "doc_id long, text string, key string, rank int"  # the last two clash with names used inside
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def expected_sample(docs: list[tuple], target: list[str | None]) -> set[tuple]:
    found = [features(text) for _, text in docs]
    source, wanted = Counter(b for _, f in found for b in f), Counter(b for t in target for b in features(t)[1])
    s_all, t_all = sum(source.values()), sum(wanted.values())
    scored = []
    for (doc_id, _), (n_words, runs) in zip(docs, found):
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((source[b] + 1) * (t_all + 10_000)))) for b in runs]
        weight = sum(gains) // len(gains) if gains else 0
        drawn = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        scored.append((doc_id, len(runs), weight, score, n_words))
    able = sorted((s for s in scored if s[0] is not None and s[4] >= 20), key=lambda s: (-s[3], s[0]))
    ranks = {s[0]: k for k, s in enumerate(able[: len(able) // 4], 1)}
    return {(*s[:4], ranks.get(s[0])) for s in scored}


def test_importance_sample(spark):
    rng = random.Random(1)
    vocabulary = [f"Wort{k}é" if k % 9 == 0 else f"word{k}" for k in range(500)] + ["x" * 100]
    docs = [(k - 5, " ".join(rng.choices(vocabulary, k=rng.randint(10, 80)))) for k in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "?!"), (None, "no id " * 20), (2**60, "long " * 50_000)]
    target = [" ".join(vocabulary[:50]), None, ""]
    table = spark.createDataFrame([(*row, "k", 1) for row in docs], DOCS)
    found = importance_sample(table, spark.createDataFrame([(t,) for t in target], "text string"))
    got = {(r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()}
    assert got == expected_sample(docs, target)


def test_equal_rows_are_drawn_once_each(spark):
    docs = spark.createDataFrame([(1, "w " * 30, "", 0)] * 200, DOCS)
    found = importance_sample(docs, docs)
    assert sorted(r["rank"] for r in found.where("rank is not null").collect()) == list(range(1, 51))
    assert found.count() == 200
    assert importance_sample(docs.where("false"), docs).count() == 0
    assert importance_sample(docs.limit(3), docs.where("false")).where("rank is not null").count() == 0


@pytest.mark.parametrize("wanted", [1, 37, 999, 1000])
def test_last_drawn_row(spark, wanted):
    rng = random.Random(wanted)
    rows = [(rng.randint(0, 20), rng.randint(0, 30), k) for k in range(1000)]
    table = spark.createDataFrame(rows, "score long, id long, number long")
    assert importance.last_drawn(table, wanted) == sorted(rows, key=lambda r: (-r[0], r[1], r[2]))[wanted - 1]


def expected_negatives(rows: list[tuple]) -> set[tuple]:
    ids, labels = (np.array([r[k] for r in rows]) for k in (0, 1))
    vectors = np.floor(256 * np.array([r[2] for r in rows])).astype(np.int64)
    found = set()
    for k in np.flatnonzero(ids % 10 == 0):
        score = vectors @ vectors[k]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[k] and i != k][:5]:
            band = [i for i in order if labels[i] != labels[k] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            found |= {(ids[k], ids[p], n, ids[i], score[p], score[i]) for n, i in enumerate(band, 1)}
    return found


@pytest.mark.parametrize("block", [50_000, 100])
def test_hard_negatives(spark, block):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 12)) * 0.3
    rows = [(k, k % 3, (centres[k % 6] + rng.normal(size=12) * 0.2).tolist()) for k in range(600)]
    rows += [(600 + k, k % 2, rows[5][2]) for k in range(40)]  # ties
    odd = [(990, None, [1.0] * 12), (980, 1, None), (970, 1, [float("nan")] * 12), (960, 1, [None] * 12), (None, 1, [1.0] * 12), (950, 1, [1.0, 2.0]), (940, 1, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("positive", F.lit("x"))
    found = hard_negatives(table, F.col("vec_id") % 10 == 0, block_rows=block).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected_negatives(rows)
    assert hard_negatives(table.where("false"), F.lit(True)).count() == 0


def expected_unique(docs: list[tuple], window: int) -> dict:
    words = {doc_id: (text or "").encode().split() for doc_id, text in docs}
    runs = Counter(tuple(w[k : k + window]) for w in words.values() for k in range(len(w) - window + 1))
    kept = {}
    for doc_id, found in words.items():
        covered = {k + j for k in range(len(found) - window + 1) if runs[tuple(found[k : k + window])] > 1 for j in range(window)}
        kept[doc_id] = (len(found), len(covered), b" ".join(w for k, w in enumerate(found) if k not in covered).decode())
    return kept


def test_repeated_passages(spark):
    rng = random.Random(3)

    def prose(n: int) -> list[str]:
        return ["".join(rng.choices("abcdé", k=rng.randint(1, 4))) for _ in range(n)]

    shared, long = prose(60), prose(400)
    docs = [(k, " ".join(prose(30) + shared[k % 7 : 60 - k % 5] + prose(k))) for k in range(40)]
    docs += [(50, " ".join(long)), (51, "\n".join(long[:200]) + "\t new " + " ".join(long[200:])), (52, "a " * 40), (53, "b " * 35), (54, "c " * 34)]
    docs += [(60, " ".join(shared[:35])), (61, " ".join(shared[:35])), (62, "d e"), (63, "d e"), (70, None), (71, ""), (72, " \n")]
    docs += [(80, " ".join(prose(30_000)))]
    table = spark.createDataFrame([(*row, "k", 1) for row in docs], DOCS)
    found = {r.doc_id: r.unique for r in without_repeats(table).collect()}
    assert {i: (u.n_words, u.n_removed, u.text) for i, u in found.items()} == expected_unique(docs, 35)
    assert [tuple(s) for s in found[51].spans] == [(0, 200), (201, 200)]
    assert without_repeats(table.where("false")).count() == 0
    repeated = without_repeats(spark.createDataFrame([(1, " ".join(long), "", 0)] * 3 + [(None, "x", "", 0)], DOCS)).collect()
    assert sorted(r.unique.n_removed for r in repeated) == [0, 400, 400, 400]


def test_jobs_on_odd_tables(spark, data_dir):
    """The digests of the jobs, on tables with NULLs."""
    folder = f"{data_dir}/odd"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    items = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert {tuple(r) for r in benchmark_like_documents(spark, folder).collect()} == expected_sample(docs, items)
    unique = expected_unique(docs, 35)
    for row in documents_without_repeats(spark, folder).collect():
        assert (row.n_words, row.n_removed, row.kept_sha256) == (*unique[row.doc_id][:2], hashlib.sha256(unique[row.doc_id][2].encode()).hexdigest())
    assert mined_negatives(spark, folder).where("rank = 1").count() > 0
