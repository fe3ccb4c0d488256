"""Totals kept by signed changes equal a full recount, however the input arrives."""

import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import as_bag
from ridemart import ride_totals, runs, storage
from ridemart.jobs import incremental_ride_totals
from ridemart.plans import facts, ingest
from ridemart.sources import landing
from ridemart.sources.tables import Dataset


def recount(spark, base):
    """All reports from scratch, group by group in plain Python."""
    ds = Dataset(spark, base)
    merged = ingest.merge_trip_uploads(ds.trips, landing.good_lines(ds.trip_landing))
    rows = facts.fact_trips(merged, ds.stations, ds.riders).collect()
    found = {}
    for r in rows:
        for report, by in ride_totals.REPORTS.items():
            key = (report, *[r[g] if g in by else None for g in ride_totals.GROUPS])
            rides, minutes = found.get(key, (0, None))
            if r.trip_duration_minutes is not None:
                minutes = (minutes or 0) + r.trip_duration_minutes
            found[key] = (rides + 1, minutes)
    return as_bag([(*k, *v) for k, v in found.items()])


@pytest.fixture
def dataset(odd_dir, tmp_path):
    """A copy of the odd rows whose trips and landed lines arrive in parts, in any order."""
    pick = random.Random(3)
    parts = []
    for name in ("trips", "trip_landing"):
        table = pq.read_table(f"{odd_dir}/{name}.parquet")
        (tmp_path / f"{name}.parquet").mkdir()
        which = [pick.randrange(4) for _ in range(table.num_rows)]
        parts += [(name, i, table.filter(pa.array([w == i for w in which]))) for i in range(4)]
    pick.shuffle(parts)
    parts.sort(key=lambda p: p[1] > 0)  # both tables exist from the first run on
    for name in ("stations", "riders"):
        shutil.copy(f"{odd_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
        (tmp_path / f"{name}.parquet").chmod(0o644)

    def deliver(n):
        for name, i, table in parts[:n]:
            pq.write_table(table, tmp_path / f"{name}.parquet" / f"part-{i}.parquet")
        del parts[:n]

    return str(tmp_path), deliver


def test_totals_equal_a_recount_after_every_delivery(spark, dataset, monkeypatch):
    base, deliver = dataset
    deliver(2)
    assert as_bag(incremental_ride_totals(spark, base).collect()) == recount(spark, base)
    deliver(3)
    monkeypatch.setattr(runs, "commit", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):  # stopped before its end, a run has no effect
        incremental_ride_totals(spark, base)
    monkeypatch.undo()
    assert as_bag(incremental_ride_totals(spark, base).collect()) == recount(spark, base)
    deliver(3)
    assert as_bag(incremental_ride_totals(spark, base).collect()) == recount(spark, base)

    count_runs = lambda: spark.read.parquet(storage.table_location(spark, base, "ride_totals") + "/runs").select("run").distinct().count()
    before = count_runs()
    assert as_bag(incremental_ride_totals(spark, base).collect()) == recount(spark, base) and count_runs() == before == 3

    riders = pq.read_table(f"{base}/riders.parquet").to_pylist()
    changed = [{**r, "is_member": not r["is_member"], "birthday_date": "1990-01-02"} if i % 3 == 0 else r for i, r in enumerate(riders) if i % 7]
    pq.write_table(pa.Table.from_pylist(changed, pq.read_schema(f"{base}/riders.parquet")), f"{base}/riders.parquet")
    spark.catalog.refreshByPath(base)
    assert as_bag(incremental_ride_totals(spark, base).collect()) == recount(spark, base) and count_runs() == 4


def test_a_later_run_writes_only_trips_that_changed(spark, dataset):
    base, deliver = dataset
    deliver(8)
    incremental_ride_totals(spark, base)
    fields = pq.read_schema(f"{base}/trips.parquet/part-0.parquet")
    old = pq.read_table(f"{base}/trips.parquet").to_pylist()
    uploaded = {r.trip_id for r in landing.good_lines(Dataset(spark, base).trip_landing).collect()}
    corrected = next(r for r in old if r["trip_id"] and r["trip_id"] not in uploaded)
    rows = [{**corrected, "ended_at": "01/01/2090 00:00"}, {**corrected, "trip_id": "made up", "start_station_id": "nowhere"}, old[0]]
    pq.write_table(pa.Table.from_pylist(rows, fields), f"{base}/trips.parquet/part-9.parquet")
    assert as_bag(incremental_ride_totals(spark, base).collect()) == recount(spark, base)
    versions = spark.read.parquet(storage.table_location(spark, base, "ride_totals") + "/versions")
    last = versions.agg({"run": "max"}).first()[0]
    assert {r.trip_id for r in versions.where(versions["run"] == last).collect()} == {corrected["trip_id"], "made up"}
