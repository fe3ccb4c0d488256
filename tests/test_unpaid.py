"""Unpaid trips followed over streams equal SQL over the whole tables, however the rows arrive."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from helpers import as_bag
from ridemart.streaming import unpaid
from ridemart.streaming.common import run_to_end
from test_against_sql import duck

SQL = (Path(unpaid.__file__).parent / "sql" / "stream_unpaid_trips.sql").read_text()


def test_unpaid_trips_in_any_order_of_arrival(spark, odd_dir, tmp_path):
    pick = random.Random(1)
    folders = {t: tmp_path / t for t in unpaid.REDUCED}
    tables = {t: pq.read_table(f"{odd_dir}/{t}.parquet") for t in folders}
    which = {t: [pick.randrange(3) for _ in range(tables[t].num_rows)] for t in folders}
    root = str(tmp_path / "state")
    reported = []
    for i in range(3):
        for t, folder in folders.items():
            folder.mkdir(exist_ok=True)
            pq.write_table(tables[t].filter(pa.array([w == i for w in which[t]])), folder / f"part-{i}.parquet")
        for _ in range(1 + i % 2):  # starting again without new files changes nothing
            for query in unpaid.start_feeds(spark, {t: str(f) for t, f in folders.items()}, root):
                run_to_end(query)
        reported += [r.trip_id for r in unpaid.report_overdue(spark, root, ("2021-06-01", "2022-03-01", "2200-01-01")[i]).collect()]
    columns, expected = duck(odd_dir, SQL)
    got = unpaid.unpaid_trips(spark, root)
    assert got.columns == columns and as_bag(got.collect()) == as_bag(expected)
    assert len(reported) == len(set(reported)) and {r[0] for r in expected if r[3].year < 2200} <= set(reported)
    assert unpaid.report_overdue(spark, root, "2200-01-01").isEmpty()


def test_overdue_trips_are_reported_from_a_list_already_found(spark, tmp_path):
    found = spark.sql("SELECT 'a' trip_id, 1L member_id, timestamp'2021-01-01' ended_at, date'2021-01-31' due_date, CAST(NULL AS date) paid_late_on")
    report = lambda day: [r.trip_id for r in unpaid.report_overdue(spark, str(tmp_path), day, among=found).collect()]
    assert [report(d) for d in ("2021-01-31", "2021-02-01", "2021-02-02")] == [[], ["a"], []]
