"""Streaming jobs over a feed split into several files, stopped and resumed.

The feed table is cut into four files in table order, so re-sent copies
and late messages fall into later micro-batches; in the odd copy of the
tables an earlier copy of a message can even arrive after a later one.  Each job first runs on
the first two files (a stop), then resumes on all four; the final result
must equal the reference SQL over the whole feed.
"""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from contrail.plans import reference_sql
from contrail.sources import tables
from contrail.streaming import feed
from tests.oracle import normalized

PARTS = 4


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed_parts(request, data_dir):
    source = os.path.join(data_dir, request.param)
    table = pq.read_table(os.path.join(source, "leg_feed.parquet"))
    step = -(-table.num_rows // PARTS)
    return source, [table.slice(i * step, step) for i in range(PARTS)]


def _deliver(folder, parts, upto):
    for i in range(upto):
        path = os.path.join(folder, f"leg_feed_{i}.parquet")
        if not os.path.exists(path):
            pq.write_table(parts[i], path)


def _expected(source, folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW leg_feed AS SELECT * FROM read_parquet('{folder}/leg_feed_*.parquet')")
    con.execute(f"CREATE VIEW passengers AS SELECT * FROM read_parquet('{source}/passengers.parquet')")
    return con.execute(reference_sql(name)).fetchall()


JOBS = {
    "feed_ingest": lambda spark, src: lambda folder, target: feed.feed_ingest(spark, folder, target, 1),
    "stream_flights_per_month": lambda spark, src: lambda folder, target: feed.stream_flights_per_month(
        spark, folder, target, 1
    ),
    "stream_most_frequent_fliers": lambda spark, src: lambda folder, target: feed.stream_most_frequent_fliers(
        spark, folder, tables.passengers(spark, src), target, 100, 1
    ),
    "stream_shared_flights": lambda spark, src: lambda folder, target: feed.stream_shared_flights(
        spark, folder, target, 3, 1
    ),
    "stream_longest_run_outside_uk": lambda spark, src: lambda folder, target: feed.stream_longest_run_outside_uk(
        spark, folder, target, 1
    ),
    "stream_late_legs_per_day": lambda spark, src: lambda folder, target: feed.stream_late_legs_per_day(
        spark, folder, target, 8, 1
    ),
}


def test_restart_with_no_new_files_changes_nothing(spark, feed_parts, tmp_path):
    _, parts = feed_parts
    incoming, target = str(tmp_path / "incoming"), str(tmp_path / "target")
    os.makedirs(incoming)
    _deliver(incoming, parts, PARTS)
    first = normalized(tuple(r) for r in feed.feed_ingest(spark, incoming, target, 2).collect())
    again = normalized(tuple(r) for r in feed.feed_ingest(spark, incoming, target, 2).collect())
    assert first == again


def _ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


# Made-up feed messages: (msg_id, sent_at, passengerId, flightId, from, to, date).
# File 1 lands message 1 naming passenger 10; file 2 brings an earlier copy of
# message 1 naming passenger 11 on another flight and day, which supersedes it;
# file 3 repeats a message with the same sent_at and adds a late leg.
MADE_UP_FILES = [
    [
        (1, "2017-03-01T10:00:00", 10, 100, "fr", "uk", "2017-03-01"),
        (2, "2017-03-01T10:05:00", 12, 100, "fr", "uk", "2017-03-01"),
        (3, "2017-03-01T10:06:00", 13, 100, "fr", "de", "2017-03-01"),
        (4, "2017-03-02T08:00:00", 12, 101, "uk", "fr", "2017-03-02"),
        (5, "2017-03-02T08:01:00", 13, 101, "uk", "fr", "2017-03-02"),
        (6, "2017-03-02T08:02:00", 10, 101, "uk", "fr", "2017-03-02"),
    ],
    [
        (1, "2017-03-01T09:00:00", 11, 102, "es", "it", "2017-02-28"),
        (7, "2017-03-03T07:00:00", 12, 102, "es", "it", "2017-03-03"),
        (8, "2017-03-03T07:01:00", 13, 102, "es", "it", "2017-03-03"),
        (9, "2017-03-03T07:02:00", 11, 100, "fr", "uk", "2017-03-01"),
    ],
    [
        (7, "2017-03-03T07:00:00", 12, 102, "es", "it", "2017-03-03"),
        (10, "2017-03-20T07:00:00", 12, 100, "fr", "uk", "2017-03-01"),
        (11, "2017-03-20T07:01:00", 13, 103, None, None, None),
        (12, "2017-03-20T07:02:00", None, 103, "pt", "uk", "2017-03-19"),
    ],
]
