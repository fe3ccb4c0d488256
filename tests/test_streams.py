"""Streaming jobs end where the batch jobs over the same tables end, and restarts change nothing."""

import datetime

import pytest
from pyspark.sql import functions as F

from ridemart.streaming import jobs as S
from helpers import as_bag
from ridemart import jobs
from ridemart.functions import time as T
from ridemart.plans import ingest, quality, rider_changes
from ridemart.sources import landing
from ridemart.sources.tables import load
from ridemart.streaming import departures, trip_uploads
from ridemart.streaming.common import run_to_end


@pytest.fixture(scope="module")
def base(odd_dir):
    return odd_dir


def test_trip_ingest_keeps_latest_upload(spark, base):
    got = S.stream_trip_ingest(spark, base)
    expected = ingest.latest_upload_per_trip(landing.good_lines(load(spark, base, "trip_landing")))
    assert as_bag(got.collect()) == as_bag(expected.collect())
    again = S.stream_trip_ingest(spark, base)
    assert as_bag(again.collect()) == as_bag(expected.collect())


def test_minutes_by_weekday_counts_latest_versions(spark, base):
    got = S.stream_minutes_by_weekday(spark, base)
    cur = ingest.latest_upload_per_trip(landing.good_lines(load(spark, base, "trip_landing")))
    s, e = T.parse_trip_time("started_at"), T.parse_trip_time("ended_at")
    expected = cur.groupBy(T.weekday_name(s).alias("week_day_name")).agg(
        F.count(F.lit(1)).alias("rides"), F.sum(T.duration_minutes(s, e)).alias("trip_duration_minutes_sum"))
    assert as_bag(got.collect()) == as_bag(expected.collect())


def test_rider_upsert_equals_batch_merge(spark, base):
    got = S.stream_rider_upsert(spark, base)
    expected = rider_changes.merge_rider_changes(load(spark, base, "riders"), load(spark, base, "rider_updates"))
    assert as_bag(got.collect()) == as_bag(expected.collect())


def test_spend_by_month_counts_each_payment_once(spark, base):
    got = S.stream_spend_by_month(spark, base)
    kept = quality.dedupe_payments(load(spark, base, "payments")).where(F.col("date").isNotNull())
    expected = kept.groupBy(T.month_start("date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(22,2)").alias("amount"))
    assert as_bag(got.collect()) == as_bag(expected.collect())


def test_hourly_departures_follow_the_watermark_rule(spark, base):
    got = {(r[0], r[1]): r[2] for r in S.stream_station_hourly_departures(spark, base).collect()}
    lines = landing.good_lines(load(spark, base, "trip_landing")).select(
        "received_at", "start_station_id", T.parse_trip_time("started_at").alias("t")
    ).where(F.col("t").isNotNull()).collect()
    batches = {}
    for r in lines:
        batches.setdefault(r.received_at, []).append(r)
    expected, newest = {}, None
    for arrival in sorted(batches):
        rows = batches[arrival]
        cutoff = None if newest is None else newest - datetime.timedelta(days=3)
        for r in rows:
            if cutoff is not None and r.t < cutoff:
                continue
            if r.start_station_id is not None:
                key = (r.start_station_id, r.t.replace(minute=0, second=0, microsecond=0))
                expected[key] = expected.get(key, 0) + 1
        top = max(r.t for r in rows)
        newest = top if newest is None or top > newest else newest
    assert got == expected


LINES = "file_name string, line_no int, line string, received_at timestamp"


def land(spark, folder, *rows):
    """Write made-up landed lines (file, line number, trip id, start, day received) as one more file."""
    lines = [(f, n, f"{t},classic_bike,{s},{s},A,B,1" if s else "cut short", datetime.datetime(2021, 3, d)) for f, n, t, s, d in rows]
    spark.createDataFrame(lines, LINES).coalesce(1).write.mode("append").parquet(folder)


def test_quarantine_counts_equal_the_batch_table(spark, base):
    expected = jobs.trip_line_quarantine(spark, base).groupBy("file_name", "reason").count()
    for _ in range(2):
        assert as_bag(S.stream_quarantine_by_reason(spark, base).collect()) == as_bag(expected.collect())


def test_quarantined_lines_count_once_across_restarts(spark, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    for day, lines in ((20, 2), (1, 1), (1, 3)):
        land(spark, folder, *[(f"f{day}", n, "x", None, day) for n in range(lines)], ("good", 1, "T1", "01/03/2021 10:00", 2))
        run_to_end(trip_uploads.start_quarantine(spark, folder, root))
        run_to_end(trip_uploads.start_quarantine_counts(spark, root))
    got = trip_uploads.quarantine_by_reason(spark, root).orderBy("file_name").collect()
    assert [tuple(r) for r in got] == [("f1", "field_count", 3), ("f20", "field_count", 2)]


def test_late_files_are_quarantined_once(spark, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    for day in (20, 1, 2):
        land(spark, folder, (f"f{day}", 1, "x", None, day), (f"f{day}", 1, "x", None, day))
        for query in trip_uploads.start_trip_ingest(spark, folder, root):
            run_to_end(query)
    land(spark, folder, ("f2", 1, "x", None, 2), ("g", 1, "T1", "01/03/2021 10:00", 2))
    for query in trip_uploads.start_trip_ingest(spark, folder, root):
        run_to_end(query)
    got = trip_uploads.quarantine(spark, root).orderBy("file_name").collect()
    assert [(r.file_name, r.line_no) for r in got] == [("f1", 1), ("f2", 1), ("f20", 1)]


@pytest.mark.parametrize("restart", [True, False])
def test_files_of_one_arrival_do_not_make_each_other_late(spark, tmp_path, restart):
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    go = lambda: run_to_end(departures.start_hourly_departures(spark, folder, root))
    land(spark, folder, ("a", 1, "T1", "10/03/2021 10:00", 10))
    if restart:
        go()
    land(spark, folder, ("b", 1, "T2", "08/03/2021 10:00", 10))
    land(spark, folder, ("c", 1, "T3", "01/03/2021 10:00", 10), ("d", 1, "T4", "07/03/2021 09:59", 11), ("d", 2, "T5", "07/03/2021 10:00", 11))
    go()
    got = sorted((r.window_start.day, r.departures) for r in departures.hourly_departures(spark, root).collect())
    assert got == [(1, 1), (7, 1), (8, 1), (10, 1)]
    assert departures.late_rows(spark, root) == 1
