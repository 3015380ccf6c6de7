"""Feeds stored as table folders, restarts after a stopped write, and the closing of flight days."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from contrail import jobs, schemas
from contrail.streaming import feed
from tests.oracle import normalized


def _leave_half_written(folder):
    """Put files below ``folder`` like those of a write that was stopped (made up for the test)."""
    for name in ("_temporary/0/task_1", ".spark-staging-1/batch_id=0"):
        os.makedirs(os.path.join(folder, name), exist_ok=True)
        with open(os.path.join(folder, name, "part-00000.parquet"), "wb") as out:
            out.write(b"PAR1")


def test_feed_folder_equals_feed_file_after_a_stop(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    folder = tmp_path / "tables"
    spark.read.parquet(f"{source}/leg_feed.parquet").repartition(3).write.parquet(str(folder / "leg_feed.parquet"))
    shutil.copy(f"{source}/passengers.parquet", folder)
    for name in ("feed_ingest", "stream_flights_per_month", "stream_late_legs_per_day", "stream_shared_flights"):
        target = str(tmp_path / name)
        for state in ("legs", "landed", "support", "members", "pairs", "on_time", "closed", "late", "counts"):
            _leave_half_written(os.path.join(target, state))
        job = getattr(jobs, name)
        from_folder, from_file = (normalized(map(tuple, df.collect())) for df in (job(spark, str(folder), target), job(spark, source)))
        assert from_folder == from_file and from_folder, name


def test_load_restarts_over_half_written_folders(spark, data_dir, tmp_path):
    source, target = os.path.join(data_dir, "sf0.001"), str(tmp_path / "load")
    for state in ("table", "quarantine", "manifest"):
        _leave_half_written(os.path.join(target, state))
    loaded = jobs.load_flight_files(spark, source, target)
    assert loaded.count() == jobs.load_flight_files(spark, source).count() > 0


def _send(folder, number, rows):
    utc = dt.timezone.utc
    names = schemas.LEG_FEED.fieldNames()
    days = [dict(zip(names, (m, dt.datetime(2017, *sent, tzinfo=utc), p, 1, "fr", "de", dt.date(2017, *day)))) for m, sent, p, day in rows]
    types = [pa.int64(), pa.timestamp("us", "UTC"), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.date32()]
    pq.write_table(pa.Table.from_pylist(days, pa.schema(list(zip(names, types)))), os.path.join(folder, f"leg_feed_{number}.parquet"))


def test_closed_days_follow_earlier_copies_and_older_batches(spark, tmp_path):
    # Made-up messages: id, sent (month, day), passenger, flight day.
    folder, target = str(tmp_path / "feed"), str(tmp_path / "state")
    os.makedirs(folder)
    _send(folder, 0, [(1, (1, 3), 7, (1, 2)), (2, (3, 1), 8, (3, 1))])
    first = feed.stream_late_legs_per_day(spark, folder, target)
    assert {r.date.day: r.legs for r in first.where("month(date) = 1").collect()} == {2: 1}
    _send(folder, 1, [(1, (1, 1), 7, (1, 5)), (3, (1, 4), 9, (1, 5)), (4, (1, 4), 9, (1, 6))])
    second = feed.stream_late_legs_per_day(spark, folder, target)
    assert {r.date.day: r.legs for r in second.where("month(date) = 1").collect()} == {5: 2, 6: 1}
