"""Mixing sources into a curriculum: how much of each source is taken, and where in training it comes.

Every source has a weight that changes over training, given at evenly spaced points and linear in between.
The integral of a source's schedule is its share of the mix.  Sources too small for their share are repeated
up to a limit, and what they cannot give goes to the others.  Within a source the documents follow each other
in a random but repeatable order; a document's position in training is the time at which the source's
cumulative demand reaches it, found by inverting the integral.  Sorted by position, the documents of all
sources interleave as the schedules ask.

All steps are Spark SQL expressions, aggregations and windows.  Running totals are taken within buckets of
bounded size and joined to the totals of the buckets before, so that a source with a third of all documents
is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemart.llm.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]++"
DOCS_PER_BUCKET = 2_000
# Room below this share of a source's target is filled by one document, larger room by further turns.
SMALL_ROOM = 0.002
# Schedules by a source's place in code point order, repeating: a general source that fades out, one that
# stays, and one that comes in late. Their integrals are 5, 2 and 1.
SCHEDULES = ((7.0, 5.0, 3.0), (2.0, 2.0, 2.0), (0.25, 0.75, 2.25))


def area(weights: Column) -> Column:
    """The integral over the whole of training of weights at evenly spaced points."""
    steps = F.size(weights) - 1
    ends = weights[0] / 2 + weights[steps] / 2
    return (F.aggregate(weights, F.lit(0.0), lambda s, w: s + w) - ends) / steps


def time_of(demand: Column, weights: Column) -> Column:
    """When the integral of ``weights`` has reached ``demand``: from 0 to 1."""
    steps = F.size(weights) - 1
    before = F.struct(F.lit(0).alias("k"), demand.cast("double").alias("rest"))

    def pass_over(s: Column, k: Column) -> Column:
        part = (weights[k] + weights[k + 1]) / 2 / steps
        go_on = (s["k"] == k) & (s["rest"] >= part) & (k + 1 < steps)
        return F.struct(F.when(go_on, k + 1).otherwise(s["k"]).alias("k"), F.when(go_on, s["rest"] - part).otherwise(s["rest"]).alias("rest"))

    def within(s: Column) -> Column:
        # the root of a * u + (b - a) * u^2 / 2 = need, in a form that also holds for a = b
        a, b, need = weights[s["k"]], weights[s["k"] + 1], s["rest"] * steps
        root = F.sqrt(F.greatest(a * a + 2 * (b - a) * need, F.lit(0.0)))
        return (s["k"] + F.least(F.coalesce(F.try_divide(2 * need, a + root), F.lit(0.0)), F.lit(1.0))) / steps

    return F.aggregate(F.sequence(F.lit(0), steps - 1), before, pass_over, within)


def source_targets(sizes: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES, total: float = 1.5,
                   repeats: float = 2.0) -> DataFrame:
    """Add ``weights`` and ``target`` to a table of sources (source, source_size).

    The sources, by code point with null last, take the schedules in turn.  Together they get ``total`` times
    all sizes by the integrals of their schedules; none gets more than ``repeats`` times its own size, and
    the excess is shared among the others by weight until none is above.

    That common level is found at once: with the sources in the order in which they reach their limits, the
    level that remains after each is largest at the right cut.
    """
    every, by_name = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    rows = sizes.withColumn("weights", F.lit([[float(w) for w in s] for s in schedules])[(F.row_number().over(by_name) - 1) % len(schedules)])
    rows = rows.withColumns({"__w": area(F.col("weights")), "__limit": F.col("source_size") * F.lit(float(repeats))})
    full = Window.orderBy(F.try_divide("__limit", "__w").asc_nulls_last(), F.col("source").asc_nulls_last())
    given = F.coalesce(F.sum("__limit").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    wanting = F.sum("__w").over(full.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("__all", F.sum("source_size").over(every) * F.lit(float(total)))
    rows = rows.withColumn("__level", F.try_divide(F.col("__all") - given, wanting))
    level = F.coalesce(F.max("__level").over(every), F.lit(0.0))
    return rows.withColumn("target", F.least("__limit", F.col("__w") * level)).drop("__w", "__limit", "__all", "__level")


def running_totals(rows: DataFrame) -> DataFrame:
    """Add ``end``, the words of a source up to and with each row (source, order, size, __n, ...) in the order of ``order``.

    ``__n`` is at least the number of the source's rows; they are cut into buckets of about ``DOCS_PER_BUCKET``.
    """
    rows = rows.withColumn("__bucket", F.pmod(F.shiftright("order", 8), F.ceil(F.col("__n") / DOCS_PER_BUCKET)))
    sums = rows.groupBy(F.col("source").alias("__source"), F.col("__bucket").alias("__b")).agg(F.sum("size").alias("__sum"))
    before = Window.partitionBy("__source").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("__source", "__b", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy("source", "__bucket").orderBy("order", "size", "row").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("end", F.sum("size").over(within))
    rows = rows.join(sums, rows["source"].eqNullSafe(sums["__source"]) & (rows["__bucket"] == sums["__b"]))
    return rows.withColumn("end", F.col("__before") + F.col("end")).drop("__source", "__b", "__before", "__bucket")


def fillers(rest: DataFrame, rooms: DataFrame) -> DataFrame:
    """Which documents of ``rest`` (source, row, order, size, __n) fill the ``rooms`` (source, room, target) that sources have left.

    Returns (row, at), ``at`` being the words of the room taken up to and with the document.  Each turn goes on in the
    same random order and passes over documents of more than half the room, so that the room at least halves or no such
    document is left.  One last document, the nearest in size, closes what is left if that misses the target by less.
    """
    picked = []
    rooms = rooms.select(F.col("source").alias("__s"), "room", "target", F.lit(0).cast("long").alias("used")).checkpoint(eager=True)
    while True:
        left = F.col("room") - F.col("used")
        near = rest.join(rooms, rest["source"].eqNullSafe(rooms["__s"])).where((F.col("size") > 0) & (F.col("size") < 2 * left))
        turn = running_totals(near.where((left > SMALL_ROOM * F.col("target")) & (2 * F.col("size") <= left)).drop("__s"))
        turn = turn.where(F.col("end") <= left).select("source", "row", (F.col("used") + F.col("end")).alias("at")).checkpoint(eager=True)
        if turn.isEmpty():
            break
        picked.append(turn.select("row", "at"))
        rest = rest.join(turn.select("row"), "row", "left_anti")
        used = turn.groupBy("source").agg(F.max("at").alias("__at"))
        rooms = rooms.join(used, rooms["__s"].eqNullSafe(used["source"]), "left").select(
            "__s", "room", "target", F.coalesce("__at", "used").alias("used")
        ).checkpoint(eager=True)
    last = near.groupBy("source").agg(F.min_by(F.struct("row", (F.col("used") + F.col("size")).alias("at")), F.struct(F.abs(left - F.col("size")), "order", "row")).alias("last"))
    picked.append(last.select("last.row", "last.at"))
    return reduce(DataFrame.union, picked)


def mix(docs: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES, total: float = 1.5, repeats: int = 2,
        seed: int = 0, row_col: str | None = None) -> DataFrame:
    """Assign every document (doc_id, source, text) its part in the mix.

    Returns (doc_id, size, source, source_size, target, copies, taken, positions), a row per input row: the
    document's words, its source's words and target, how often it is taken and the words that makes, and the
    training position, from 0 to 1, of each copy.  Null texts count as empty, a null source is a source of its
    own; documents without words are never taken.  ``row_col`` names a column of ``docs`` that tells rows apart where
    ids are null or repeated; it is returned too.

    Documents are taken whole and in random order, whatever their size, up to the first that exceeds its
    source's target.  What is left of the target goes to the documents behind, see :func:`fillers`.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    carried = [row_col] if row_col else []
    sized = docs.select("doc_id", *carried, F.col("source").cast("string").alias("source"), size.alias("size"))
    sized = sized.withColumn("row", F.monotonically_increasing_id()).checkpoint(eager=True)
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("__n"))
    sources = source_targets(totals, schedules, total, repeats).withColumnRenamed("source", "__source")
    rows = sized.join(sources, sized["source"].eqNullSafe(sources["__source"])).drop("__source")
    names = F.xxhash64("doc_id", *carried, F.lit(seed))
    rows = running_totals(rows.withColumns({"order": names, "goal": F.round("target").cast("long")})).checkpoint(eager=True)

    # the last time through a source ends at the cut, after ``full`` words
    part = F.coalesce(F.try_mod("goal", "source_size"), F.lit(0))
    cuts = rows.groupBy("source").agg(
        F.first("target").alias("target"), F.first(part).alias("part"), F.coalesce(F.max(F.when(F.col("end") <= part, F.col("end"))), F.lit(0)).alias("full")
    )
    rooms = cuts.select("source", "target", (F.col("part") - F.col("full")).alias("room")).where("room > 0")
    behind = rows.where(F.col("end") > part).select("source", "row", "order", "size", "__n")
    extra = fillers(behind, rooms).join(behind.select("row", "source"), "row")
    extra = extra.join(rooms.withColumnRenamed("source", "__s"), extra["source"].eqNullSafe(F.col("__s"))).select("row", (F.col("at") - F.col("room")).alias("past_goal"))
    rows = rows.join(extra, "row", "left")

    ends = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda k: k * F.col("source_size") + F.col("end"))
    ends = F.filter(ends, lambda x: x <= F.col("goal"))
    ends = F.when(F.col("past_goal").isNull(), ends).otherwise(F.concat(ends, F.array(F.col("goal") + F.col("past_goal"))))
    taken = F.when(F.col("size") > 0, F.transform(ends, lambda x: x - F.col("size") / 2)).otherwise(F.array().cast("array<double>"))
    positions = F.transform("__at", lambda x: time_of(x / F.col("target") * area(F.col("weights")), F.col("weights")))
    return rows.withColumn("__at", taken).select(
        "doc_id", *carried, "size", "source", "source_size", "target", F.size("__at").alias("copies"),
        (F.size("__at") * F.col("size")).alias("taken"), positions.alias("positions"),
    )


def in_training_order(docs: DataFrame, mixed: DataFrame, row_col: str = "doc_id") -> DataFrame:
    """The documents as training reads them: a row for every copy taken, sorted by position over all
    partitions.  ``mixed`` comes from :func:`mix` over the same documents; ``row_col`` tells their rows apart."""
    places = mixed.where("copies > 0").select(F.col(row_col).alias("__id"), F.explode("positions").alias("__position"))
    rows = docs.join(places, docs[row_col] == places["__id"])
    return rows.orderBy("__position", "__id").select(*[docs[c] for c in docs.columns])
