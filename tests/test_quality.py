"""Column profile against a plain-Python count over the same Parquet files."""

import math

import pyarrow.parquet as pq

from ridemart.plans import quality
from ridemart.sources.tables import Dataset


def canonical(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else (0.0 if v == 0 else v)
    return v


def test_profile_matches_python_counts(spark, odd_dir):
    ds = Dataset(spark, odd_dir)
    got = {(r.table_name, r.column_name): (r.rows, r.nulls, r.distinct_values)
           for r in quality.column_profile({n: getattr(ds, n) for n in Dataset.NAMES}).collect()}
    expected = {}
    for name in Dataset.NAMES:
        table = pq.read_table(f"{odd_dir}/{name}.parquet")
        for col in table.column_names:
            values = table.column(col).to_pylist()
            present = [canonical(v) for v in values if v is not None]
            expected[(name, col.lower())] = (len(values), len(values) - len(present), len(set(present)))
    assert got == expected
