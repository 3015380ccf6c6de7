"""First-meeting prediction: exact scores against brute force, and held-out accuracy."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import os
import random

from pyspark.sql import functions as F

from contrail import jobs
from contrail.plans import links


def _brute_force(edges, threshold):
    adj = collections.defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    out = {}
    for u, v in itertools.combinations(sorted(adj), 2):
        if v in adj[u]:
            continue
        common = adj[u] & adj[v]
        score = sum(1 / len(adj[z]) for z in common)
        if score >= threshold:
            out[(u, v)] = (score, len(common))
    return out


def test_scores_match_brute_force_with_a_hub(spark):
    # A made-up graph: node 0 is linked to everyone (a hub), the rest sparsely.
    rng = random.Random(3)
    edges = {(0, n) for n in range(1, 40)}
    while len(edges) < 90:
        a, b = sorted(rng.sample(range(1, 40), 2))
        edges.add((a, b))
    threshold = 0.4
    assert max(collections.Counter(x for e in edges for x in e).values()) >= (
        math.ceil(math.sqrt(2 * len(edges) / threshold)) + 1
    )
    df = spark.createDataFrame(sorted(edges), "src long, dst long")
    expected = _brute_force(edges, threshold)
    for block in (2, 2048):
        got = {
            (r.firstPassengerId, r.secondPassengerId): (r.score, r.companions)
            for r in links.resource_allocation(df, threshold, block).collect()
        }
        assert set(got) == set(expected)
        for pair, (score, companions) in expected.items():
            assert abs(got[pair][0] - score) < 1e-9
            assert got[pair][1] == companions


def test_held_out_month_beats_chance(spark, data_dir):
    legs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "legs.parquet"))
    month = dt.date(2017, 12, 1)
    result = links.evaluate_first_meetings(legs, month).first()
    assert 0 < result.predicted and 0 < result.hits <= result.predicted
    passengers = legs.where(F.col("passengerId").isNotNull() & (F.col("date") < F.lit(month)))
    n = passengers.select("passengerId").distinct().count()
    never_met = n * (n - 1) / 2 - links.co_travel_edges_before(legs, month).count()
    base_rate = result.actual / never_met
    assert result.precision > 20 * base_rate


def test_job_predicts_pairs_that_never_met(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = jobs.co_travel_link_prediction(spark, folder)
    assert out.columns == ["firstPassengerId", "secondPassengerId", "score", "companions"]
    rows = out.collect()
    assert all(r.firstPassengerId < r.secondPassengerId and r.score >= links.DEFAULT_THRESHOLD for r in rows)
