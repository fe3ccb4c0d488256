"""Landed trip lines: checks against Python's csv module, quarantine reasons and restartable loading."""

import csv
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import as_bag
from ridemart import ingestion, storage
from ridemart.plans import ingest
from ridemart.sources import landing, schemas
from ridemart.sources.tables import load

HEADER = schemas.TRIP_HEADER


def brute_force(rows):
    """Check lines one by one with the csv module: (good rows, quarantined rows)."""
    seen = {}
    for r in rows:
        seen.setdefault((r["file_name"], r["line_no"]), r)
    good, bad = [], []
    for (f, n), r in seen.items():
        text = r["line"]
        if text.startswith("\ufeff"):
            text = text[1:]
        if text.endswith("\r"):
            text = text[:-1]
        if text == "" or text == HEADER:
            continue
        fields = next(csv.reader([text]))
        member = fields[6] if len(fields) == 7 else None
        if len(fields) != 7:
            reason = "field_count"
        elif fields[0] == "":
            reason = "trip_id"
        elif member != "" and not (re.fullmatch(r"-?[0-9]+", member) and -(2**63) <= int(member) < 2**63):
            reason = "member_id"
        else:
            reason = None
        if reason:
            bad.append((f, n, r["line"], reason, r["received_at"]))
        else:
            vals = [v if v != "" else None for v in fields]
            vals[6] = int(vals[6]) if vals[6] is not None else None
            good.append((*vals, f, n, r["received_at"]))
    return good, bad


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_checks_match_csv_module(spark, which, odd_dir, small_dir):
    base = odd_dir if which == "odd" else small_dir
    rows = pq.read_table(f"{base}/trip_landing.parquet").to_pylist()
    good, bad = brute_force(rows)
    lines = load(spark, base, "trip_landing")
    assert as_bag(landing.good_lines(lines).collect()) == as_bag(good)
    assert as_bag(landing.quarantined_lines(lines).collect()) == as_bag(bad)


def test_reasons_on_made_up_lines(spark):
    # made-up landed lines covering each verdict
    rows = [
        ("f1", 1, "\ufeff" + HEADER + "\r"),
        ("f1", 2, 'A1,classic_bike,01/02/2021 08:00,01/02/2021 08:10,101,102,7\r'),
        ("f1", 3, '"A2",classic_bike,,,101,,\r'),
        ("f1", 4, "A3,classic_bike,01/02/2021 08:00\r"),
        ("f1", 5, ",classic_bike,a,b,c,d,1"),
        ("f1", 6, "A4,classic_bike,a,b,c,d,XY1"),
        ("f1", 7, "A5,classic_bike,a,b,c,d,12.5"),
        ("f1", 8, "A6,classic_bike,a,b,c,d,99999999999999999999"),
        ("f1", 9, ""),
        ("f1", 10, 'A7,"x,y",a,b,c,d,-3'),
        ("f1", 2, 'A1,classic_bike,01/02/2021 08:00,01/02/2021 08:10,101,102,7\r'),
    ]
    df = spark.createDataFrame([(*r, None) for r in rows], schemas.TRIP_LANDING)
    checked = {(r.line_no): (r.good, r.reason) for r in landing.checked_lines(df).collect()}
    assert checked == {
        2: (True, None), 3: (True, None), 4: (False, "field_count"), 5: (False, "trip_id"),
        6: (False, "member_id"), 7: (False, "member_id"), 8: (False, "member_id"), 10: (True, None),
    }
    good = {r.line_no: r for r in landing.good_lines(df).collect()}
    assert good[3].trip_id == "A2" and good[3].started_at is None and good[3].member_id is None
    assert good[10].rideable_type == "x,y" and good[10].member_id == -3


def test_loading_is_restartable_and_loads_each_file_once(spark, odd_dir, tmp_path):
    lines = load(spark, odd_dir, "trip_landing")
    root = str(tmp_path / "landing")
    files = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    first = lines.where(F.col("file_name").isin(files[: len(files) // 2]))
    ingestion.load_landed_files(spark, first, root)
    # a run that stopped after writing its lines but before committing them
    landing.checked_lines(lines, keep_skipped=True).withColumn("load_id", F.lit("interrupted")).write.mode(
        "append").partitionBy("load_id").parquet(f"{root}/{ingestion.LINES}")
    loaded = ingestion.load_landed_files(spark, lines, root)
    again = ingestion.load_landed_files(spark, lines, root)
    expected = landing.checked_lines(lines, keep_skipped=True)
    assert as_bag(loaded.collect()) == as_bag(expected.collect())
    assert again.count() == expected.count()
    assert storage.read_table(spark, f"{root}/{ingestion.MANIFEST}").count() == len(files)


def test_a_file_taken_by_two_loads_counts_once(spark, odd_dir, tmp_path):
    lines, root = load(spark, odd_dir, "trip_landing"), str(tmp_path / "landing")
    loaded = ingestion.load_landed_files(spark, lines, root).count()
    # a second load that took the same files at the same time, its manifest written for one of them only
    landing.checked_lines(lines, keep_skipped=True).withColumn("load_id", F.lit("zz")).write.mode(
        "append").partitionBy("load_id").parquet(f"{root}/{ingestion.LINES}")
    lines.select("file_name").limit(1).withColumn("load_id", F.lit("zz")).write.mode("append").parquet(f"{root}/{ingestion.MANIFEST}")
    assert ingestion.committed_lines(spark, root).count() == loaded


def test_merge_keeps_latest_upload_and_is_idempotent(spark, odd_dir):
    trips = load(spark, odd_dir, "trips")
    uploads = landing.good_lines(load(spark, odd_dir, "trip_landing"))
    merged = ingest.merge_trip_uploads(trips, uploads)
    assert merged.count() == merged.select("trip_id").distinct().count()
    ids = trips.select("trip_id").union(uploads.select("trip_id")).distinct().count()
    assert merged.count() == ids
    twice = ingest.merge_trip_uploads(merged, uploads)
    assert as_bag(twice.collect()) == as_bag(merged.collect())
    latest = ingest.latest_upload_per_trip(uploads).select(*landing.TRIP_FIELDS)
    assert latest.exceptAll(merged).count() == 0


def test_lateness_by_file_matches_line_by_line_count(spark, odd_dir):
    rows = pq.read_table(f"{odd_dir}/trip_landing.parquet").to_pylist()
    good, bad = brute_force(rows)
    files = {}
    for r in rows:
        files.setdefault(r["file_name"], r["received_at"])
    expected = {f: [received, 0, 0, 0, None] for f, received in files.items()}
    for g in good:
        f, received = g[7], g[9]
        entry = expected[f]
        entry[1] += 1
        m = re.fullmatch(r"(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})", g[2] or "")
        if m:
            try:
                start = __import__("datetime").datetime(int(m[3]), int(m[2]), int(m[1]), int(m[4]), int(m[5]))
            except ValueError:
                continue
            late = (received - start).total_seconds() / 60
            entry[3] += late > 24 * 60
            entry[4] = late if entry[4] is None else max(entry[4], late)
    for b in bad:
        expected[b[0]][2] += 1
    checked = landing.checked_lines(load(spark, odd_dir, "trip_landing"), keep_skipped=True)
    got = {r.file_name: [r.received_at, r.good_lines, r.bad_lines, r.late_lines, r.max_lateness_minutes]
           for r in ingest.upload_lateness_by_file(checked).collect()}
    assert got == expected


def test_splitting_matches_csv_module_on_generated_lines(spark):
    # made-up lines mixing commas, quotes, doubled quotes and open quotes
    rng = random.Random(5)
    alphabet = ['a', 'b', ',', '"', '""', ' ', '1']
    lines = [
        ",".join("".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 4))) for _ in range(rng.randrange(6, 9)))
        for _ in range(3000)
    ]
    lines += ['a,b"c,d', '"ab"c,d', '"ab""c",d', '"open,still,open', ',', ',,', '"",""', '"a""', 'x"', '"']
    rows = [("f", i, text, None) for i, text in enumerate(lines, start=1)]
    df = spark.createDataFrame(rows, schemas.TRIP_LANDING)
    split = landing.checked_lines(df).select("line_no", "reason", *landing.TRIP_FIELDS[:6]).collect()
    got = {r.line_no: r for r in split}
    for i, text in enumerate(lines, start=1):
        if text == "" or text == HEADER:
            assert i not in got
            continue
        fields = next(csv.reader([text]))
        r = got[i]
        if len(fields) != 7:
            assert r.reason == "field_count", (text, fields)
        else:
            assert [r[c] for c in landing.TRIP_FIELDS[:6]] == [v if v != "" else None for v in fields[:6]], text
