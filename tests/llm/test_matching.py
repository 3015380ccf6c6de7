"""Near duplicates, benchmark matches, vector search and archives against brute force; all inputs are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import neighbours, web_archive
from contrail.llm.decontamination import benchmark_matches
from contrail.llm.similarity_join import near_duplicates, stopping_depth
from contrail.llm.text import shingles, words

DOCS = "doc_id long, text string, component string, tree int"  # the last two clash with names used inside


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def jaccard(a: str, b: str) -> float:
    one, two = ({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in (words(t.encode()) for t in (a, b)))
    return len(one & two) / len(one | two) if one and two else 0.0


def test_shingles_are_distinct_runs_across_blocks():
    tokens = [b"w%d" % (k % 9001) for k in range(20_000)]
    runs = {tuple(tokens[k : k + 5]) for k in range(len(tokens) - 4)}
    assert len(shingles(tokens, 5)) == len(runs)
    assert len(shingles(tokens[:3], 5)) == 1 and len(shingles([], 5)) == 0


def test_near_duplicates_match_brute_force(spark):
    texts = {}
    for group in range(12):
        base = prose(group, 150)
        for version in range(group % 5 + 1):
            changed = list(base)
            for k in range(version):
                changed[(k * 37 + version * 11) % 150] = f"new{version}x{k}"
            texts[len(texts)] = " ".join(changed)
    texts[100], texts[101], texts[102] = texts[0].upper() + "!", "one two", "One, two"
    texts[103] = " ".join(prose(99, 30_000))
    rows = [(i, t, "c", 1) for i, t in texts.items()] + [(200, None, "c", 1), (201, "", None, None), (202, "?!", "c", 1)]
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows + rows[:2] + [(None, "x", "c", 1)], DOCS)).collect()}
    assert set(found) == {r[0] for r in rows}
    linked = {i: {j for j in texts if i != j and jaccard(texts[i], texts[j]) >= 0.8} for i in texts}
    assert {i: found[i].n_links for i in texts} == {i: len(linked[i]) for i in texts}
    for i in texts:
        assert all(found[i].class_id == found[j].class_id for j in linked[i])
    assert all(found[i].class_id == i and found[i].n_links == 0 for i in (200, 201, 202))


def test_repeated_ids_keep_the_links_of_all_their_texts(spark):
    first, second = " ".join(prose(1, 100)), " ".join(prose(2, 100))
    rows = [(1, first), (1, second), (2, second + " end"), (3, first + " end"), (4, first), (5, first)]
    found = near_duplicates(spark.createDataFrame([(*r, "", 0) for r in rows], DOCS)).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in found) == [(1, 1, 1), (1, 1, 3), (2, 1, 1), (3, 1, 3), (4, 1, 3), (5, 1, 3)]


def test_one_large_group_is_verified_in_cells(spark, monkeypatch):
    monkeypatch.setattr("contrail.llm.similarity_join.CELL_TEXTS", 8)
    base = prose(5, 200)
    rows = [(i, " ".join([*base[:i], "changed", *base[i + 1 :]]), "", 0) for i in range(40)]
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 39)}


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    assert stopping_depth(0.8) == 5


@pytest.mark.parametrize("block", [2_000_000, 1])
def test_benchmark_matches(spark, block):
    item = "Wer A b c d e f g h i j k"  # 12 words: windows 0-9, 1-10 and 2-11
    items = spark.createDataFrame(
        [("q1", item), ("q2", "Short answer"), ("q3", None), ("q4", "..."), (None, "no id"), ("q1", item)], "item_id string, text string"
    )
    docs = spark.createDataFrame(
        [(1, "é; wer a, B c d e f g h i END"), (2, "a short\nANSWER no  id"), (3, None), (4, ""), (5, "a b c d e f g h i"), (6, item * 2)],
        "doc_id long, text string",
    ).withColumn("item_id", F.lit("kept"))
    found = {r.doc_id: r for r in benchmark_matches(docs, items, into="hits", max_automaton_bytes=block).collect()}
    seen = {i: (r.hits.n_words, r.hits.n_hit, r.hits.item_ids) for i, r in found.items()}
    assert seen == {1: (12, 10, ["q1"]), 2: (5, 4, ["q2"]), 3: (0, 0, []), 4: (0, 0, []), 5: (9, 0, []), 6: (23, 22, ["q1"])}
    assert [tuple(s) for s in found[1].hits.spans] == [(3, 25)] and found[1].item_id == "kept"
    none = benchmark_matches(docs, items.where("false"), into="hits").agg(F.sum("hits.n_hit"), F.sum("hits.n_words")).first()
    assert tuple(none) == (0, 49)


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 16))
    points = [(k, (centres[k % 8] + rng.normal(size=16) * 0.7).tolist()) for k in range(3000)]
    points += [(3000 + k, points[0][1]) for k in range(30)]  # ties
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (None, [1.0] * 16), (9020, [1.0, 2.0])]
    table = spark.createDataFrame(points + odd, "vec_id long, embedding array<double>").withColumn("rank", F.lit(1))
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, candidates=1500, block_rows=1000).collect()
    vectors, ids = np.array([v for _, v in points]), np.array([i for i, _ in points])
    hits = total = 0
    for query in ids[ids % 20 == 0]:
        score = vectors @ vectors[query]
        order = [i for i in np.lexsort((ids, -score)) if i != query][:20]
        got = [r for r in found if r.query_id == query]
        assert [r.rank for r in sorted(got, key=lambda r: r.rank)] == list(range(1, 21))
        hits, total = hits + len({r.vec_id for r in got} & set(ids[order].tolist())), total + 20
    assert hits / total >= 0.9
    assert neighbours.nearest_neighbours(table.where("false"), F.lit(True)).count() == 0


def test_archives_keep_every_payload_of_a_repeated_id(spark, tmp_path):
    rows = [(1, "u", "a"), (2, "u", "b"), (2, "u", "a"), (2, "u", "a"), (3, "u", "b")]
    index = web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    found = sorted((r.page_id, r.payload or "", r.refers_to or 0) for r in web_archive.read_archives(index, str(tmp_path / "a")).collect())
    assert found == [(1, "a", 0), (2, "", 1), (2, "", 1), (2, "b", 0), (3, "", 2)]


def test_archives_are_read_by_many_tasks(spark, tmp_path):
    noise = random.Random(1)
    rows = [(k, "u", "".join(chr(noise.randint(33, 1000)) for _ in range(60_000))) for k in range(100)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    read = web_archive.read_archives(web_archive.write_archives(pages, str(tmp_path / "a")), str(tmp_path / "a"))
    assert read.select(F.spark_partition_id()).distinct().count() > 2


def test_archives_round_trip(spark, tmp_path):
    big = 9_007_199_254_740_993
    rows = [(big, "http://a/ b\r\nc", "<p>é</p>"), (big + 1, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "x" * 300_000), (None, "u", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("refers_to", F.lit(1))
    index = web_archive.write_archives(pages, str(tmp_path / "a"), archive_bytes=400)
    assert index.select("archive").distinct().count() > 1
    found = {r.page_id: r for r in web_archive.read_archives(index, str(tmp_path / "a")).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in found.items()} == {
        big: ("response", None, 9), big + 1: ("revisit", big, 9), 3: ("response", None, 0), 4: ("revisit", 3, 0), 5: ("response", None, 300_000),
    }
    assert found[big].payload == "<p>é</p>" and found[big].url == "http://a/%20b%0D%0Ac"
    assert found[5].payload_digest == web_archive.payload_digest(b"x" * 300_000)
    assert web_archive.read_archives(index.where("page_id = 4"), str(tmp_path / "a")).first().refers_to == 3
    assert web_archive.write_archives(pages.where("false"), str(tmp_path / "b")).count() == 0
    assert web_archive.join_ranges([(0, 10), (10, 5), (100, 5)], gap=50) == [(0, 15, 2), (100, 5, 1)]
