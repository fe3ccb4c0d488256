"""Every job that has a SQL statement of its result is compared with DuckDB running that SQL.

The SQL files beside the plans state each result directly (naive joins,
window functions, no eager aggregation), so they double as brute-force
versions of the Spark plans.  Both sides run over the same Parquet tables,
registered in DuckDB as views under their table names.
"""

from pathlib import Path

import duckdb
import pytest

from helpers import as_bag
from ridemart import jobs

SQL_DIR = Path(jobs.__file__).resolve().parent / "plans" / "sql"
TABLES = ["stations", "trips", "trip_landing", "riders", "rider_updates", "payments", "trip_payments"]
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def duck(base_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    cols, expected = duck(odd_dir, (SQL_DIR / f"{name}.sql").read_text())
    assert df.columns == cols
    assert as_bag(df.collect()) == as_bag(expected)
