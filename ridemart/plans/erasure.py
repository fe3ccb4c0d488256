"""Erasing riders whose accounts were removed, while their rides and payments stay countable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.plans.rider_changes import merge_rider_changes

# The rider's id is the seventh field of a landed line; lines with too many fields may hold it further on.
FIELDS_BEFORE = r'^(?:(?:"(?:[^"]|"")*"|[^,"]*),){6}'
NUMBER = r"[+-]?[0-9]+"


def removed_riders(riders: DataFrame, changes: DataFrame) -> DataFrame:
    """(erased): ids in the change feed that have no account after all changes.  A rider added again has one."""
    return changes.select(F.col("rider_id").alias("erased")).distinct().join(
        merge_rider_changes(riders, changes), F.col("erased") == F.col("rider_id"), "left_anti"
    )


def without_id(df: DataFrame, column: str, erased: DataFrame) -> DataFrame:
    """All rows of ``df``, with null in ``column`` where it holds an erased id."""
    rows = df.join(erased, df[column] == erased["erased"], "left")
    return rows.withColumn(column, F.when(F.col("erased").isNull(), F.col(column))).select(*df.columns)


def only_removals(changes: DataFrame, erased: DataFrame) -> DataFrame:
    """The change feed with nothing of erased riders but when they were removed."""
    rows = changes.join(erased, changes["rider_id"] == erased["erased"], "left").where("erased IS NULL OR op = 'D'")
    told = {"rider_id", "op", "changed_at"}
    return rows.select(*[c if c in told else F.when(F.col("erased").isNull(), F.col(c)).alias(c) for c in changes.columns])


def _numbers(line: Column) -> Column:
    """The whole numbers among the fields from the seventh on; empty for shorter lines."""
    fields = F.split(F.regexp_replace(line, FIELDS_BEFORE, ""), ",")
    return F.when(line.rlike(FIELDS_BEFORE), F.filter(F.transform(fields, lambda f: F.regexp_extract(f, rf'^["\s]*({NUMBER})["\s]*\z', 1).try_cast("long")), lambda n: n.isNotNull()))


def lines_without_ids(landing: DataFrame, erased: DataFrame) -> DataFrame:
    """Landed lines with an empty field where an erased rider's id stood; all else in the line stays as it came."""
    holding = landing.select(F.col("line").alias("__line"), F.explode(_numbers(F.col("line"))).alias("id")).distinct()
    holding = holding.join(erased, F.col("id") == F.col("erased")).groupBy("__line").agg(F.collect_set("id").alias("__ids"))
    rows = landing.join(holding, landing["line"] == holding["__line"], "left")
    head = F.regexp_extract("line", FIELDS_BEFORE, 0)
    number = lambda f: F.regexp_extract(f, rf'^["\s]*({NUMBER})["\s]*\z', 1).try_cast("long")
    emptied = F.transform(
        F.split(F.regexp_replace("line", FIELDS_BEFORE, ""), ","),
        lambda f: F.when(F.array_contains("__ids", number(f)), F.regexp_replace(f, NUMBER, "")).otherwise(f),
    )
    line = F.when(F.col("__ids").isNull(), F.col("line")).otherwise(F.concat(head, F.array_join(emptied, ",")))
    return rows.withColumn("line", line).select(*landing.columns)
