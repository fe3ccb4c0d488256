"""Batch sinks of the streaming jobs: replays and interrupted attempts never double count."""

from helpers import as_bag
from ridemart.streaming.common import read_batches, write_batch


def test_replayed_and_interrupted_batches_count_once(spark, tmp_path):
    root = str(tmp_path)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n int")
    second = spark.createDataFrame([("a", 5)], "k string, n int")
    write_batch(first, root, "totals", 0)
    write_batch(second, root, "totals", 1)
    # a restart replays batch 1: the same rows are written and committed again
    write_batch(second, root, "totals", 1)
    # an attempt that stopped before its commit was recorded
    second.write.parquet(f"{root}/totals/batch_id=2/attempt=aunfinished")
    got = read_batches(spark, root, "totals")
    assert as_bag(got.select("k", "n", "batch_id").collect()) == as_bag([("a", 1, 0), ("b", 2, 0), ("a", 5, 1)])


def test_nothing_written_reads_as_none(spark, tmp_path):
    assert read_batches(spark, str(tmp_path), "missing") is None
