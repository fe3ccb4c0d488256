"""Estimates of common riders stay within their bounds, also after trips were added."""

from collections import defaultdict

import pyarrow.parquet as pq

from ridemart.jobs import shared_riders_between_stations


def test_shared_riders_are_close_and_take_in_new_trips(spark, small_dir, tmp_path):
    table = pq.read_table(f"{small_dir}/trips.parquet")
    (tmp_path / "trips.parquet").mkdir()
    cut = table.num_rows // 3
    for i, part in enumerate([table.slice(0, cut), table.slice(cut)]):
        pq.write_table(part, tmp_path / "trips.parquet" / f"part-{i}.parquet")
        got = shared_riders_between_stations(spark, str(tmp_path)).collect()
    riders = defaultdict(set)
    for station, rider in zip(table["start_station_id"].to_pylist(), table["member_id"].to_pylist()):
        if station is not None and rider is not None:
            riders[station].add(rider)
    assert len(got) == len(riders) * (len(riders) - 1) // 2
    for r in got:
        a, b = riders[r.station_id], riders[r.other_station_id]
        assert r.station_id < r.other_station_id
        assert abs(r.shared_riders - len(a & b)) <= 0.05 * len(a | b) >= abs(r.all_riders - len(a | b))
