"""Running station balances, account growth and accounts as of each trip, against plain-Python versions."""

import calendar
import datetime
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from helpers import as_bag
from ridemart import jobs, storage


def test_rebalancing_need_adds_up_daily_flows(spark, odd_dir):
    flows = defaultdict(dict)
    for r in jobs.station_daily_flow(spark, odd_dir).collect():
        flows[r.station_id][r.date] = r.net_flow
    got = jobs.station_rebalancing_need(spark, odd_dir).collect()
    assert len(got) == sum(map(len, flows.values()))
    for r in got:
        assert r.cumulative_net_flow == sum(n for d, n in flows[r.station_id].items() if d <= r.date)


def test_account_growth_counts_open_accounts(spark, odd_dir):
    first = {}
    key = lambda r: [(v is not None, v.encode() if isinstance(v, str) else v) if v is not None else (False,) for v in r]
    for r in spark.read.parquet(f"{odd_dir}/riders.parquet").collect():
        if r.rider_id not in first or key(r) > key(first[r.rider_id]):
            first[r.rider_id] = r
    accounts = [(r.account_start_date, r.account_end_date) for r in first.values() if r.account_start_date]
    opened = Counter(s.replace(day=1) for s, _ in accounts)
    closed = Counter(e.replace(day=1) for _, e in accounts if e)
    got = jobs.account_growth_monthly(spark, odd_dir).orderBy("month_start").collect()
    assert (got[0].month_start, got[-1].month_start) == (min({*opened, *closed}), max({*opened, *closed}))
    for r in got:
        last = r.month_start.replace(day=calendar.monthrange(r.month_start.year, r.month_start.month)[1])
        still = sum(s <= last and (e is None or e > last) for s, e in accounts)
        assert (r.opened, r.closed, r.open_accounts) == (opened[r.month_start], closed[r.month_start], still)
    assert len(got) == (got[-1].month_start.year - got[0].month_start.year) * 12 + got[-1].month_start.month - got[0].month_start.month + 1


def test_trips_meet_the_account_valid_at_their_start(spark, odd_dir):
    versions = defaultdict(list)
    for r in jobs.rider_history(spark, odd_dir).collect():
        versions[r.rider_id].append(r)
    got = jobs.rider_history_as_of(spark, odd_dir).collect()
    assert len(got) == spark.read.parquet(f"{odd_dir}/trips.parquet").count()
    assert sum(r.valid_from is not None for r in got) > 0
    for r in got:
        at = r.started_at
        fits = [v for v in versions[r.member_id] if at and (v.valid_from or datetime.datetime.min) <= at < (v.valid_to or datetime.datetime.max)]
        assert [(v.rider_id, v.address, v.valid_from) for v in fits] == ([] if r.rider_id is None else [(r.rider_id, r.address, r.valid_from)])


def test_refreshed_fact_takes_riders_as_of_the_ride_and_settles(spark, odd_dir):
    fact = jobs.warehouse_refresh(spark, odd_dir)
    again = jobs.warehouse_refresh(spark, odd_dir)
    assert as_bag(fact.collect()) == as_bag(again.collect())
    merged = {r.trip_id: r for r in jobs.merge_trip_uploads(spark, odd_dir).collect()}
    versions = defaultdict(list)
    for r in jobs.rider_history(spark, odd_dir).collect():
        versions[r.rider_id].append(r)
    rows = fact.collect()
    assert sorted(r.trip_id for r in rows) == sorted(merged)
    for r in rows:
        at = r.started_at
        fits = [v for v in versions[r.member_id] if at and (v.valid_from or datetime.datetime.min) <= at < (v.valid_to or datetime.datetime.max)]
        assert r.is_member == (fits[0].is_member if fits else None)
        assert (r.member_id, r.start_station_id) == (merged[r.trip_id].member_id, merged[r.trip_id].start_station_id)
        assert fits or r.age_at_ride is None


def test_refresh_stores_merged_trips_in_the_dimension_and_the_fact_alone(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "output_root", lambda _: str(tmp_path))
    fact = jobs.warehouse_refresh(spark, odd_dir)
    written = {f.name: f for f in next(p for p in tmp_path.iterdir() if p.name != "intermediate").iterdir() if f.name != "landing"}
    trips = {name for name, f in written.items() if "rideable_type" in spark.read.parquet(str(f)).columns}
    assert trips == {"dim_trips", "fact_trips"}
    assert spark.read.parquet(str(written["dim_trips"])).count() == fact.count() > 0


def test_random_ids_are_stored_in_less_space_than_their_text(spark, tmp_path):
    ids = spark.range(50_000).select(F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 16).alias("trip_id"))
    stored = storage.write_table(ids, str(tmp_path / "ids"))
    size = sum(f.stat().st_size for f in (tmp_path / "ids").rglob("*.parquet"))
    assert stored.count() == 50_000 and size < 0.75 * 16 * 50_000
