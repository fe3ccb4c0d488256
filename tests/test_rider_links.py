"""Linked accounts on made-up people, and the search for candidates against comparing all of them."""

import random

import pytest
from pyspark.sql import functions as F

from ridemart.plans import rider_links

ACCOUNTS = "rider_id long, first_name string, last_name string, address string, birthday_date string"


@pytest.fixture(scope="module")
def people():
    """500 made-up people, 100 of them with a second account written differently."""
    pick = random.Random(9)
    name = lambda: "".join(pick.choice("bdfgklmnprst") + pick.choice("aeiou") for _ in range(pick.choice([2, 3]))).title()
    rows = []
    for i in range(500):
        day = f"{pick.randint(1940, 2005)}-{pick.randint(1, 12):02}-{pick.randint(1, 28):02}"
        rows.append((i, name(), name(), f"{pick.randint(1, 9999)} {name()} Street", day))
    for i, first, last, address, day in rows[:100]:
        second = [" " + first.upper(), last[:-1], address.replace("Street", "St."), "/".join(reversed(day.split("-")))]
        if i % 3 == 0:
            second[:2] = last, first
        if i % 5 == 0:
            second[3] = "unknown"
        rows.append((1000 + i, *second))
    return rows


def test_second_accounts_are_found(spark, people):
    accounts = spark.createDataFrame(people, ACCOUNTS)
    pairs = rider_links.duplicate_accounts(accounts).cache()
    known = spark.range(100).select(F.col("id").alias("rider_id"), (F.col("id") + 1000).alias("other_rider_id"))
    precision, recall = rider_links.precision_and_recall(pairs, known, known.select(F.col("other_rider_id").alias("rider_id"))).first()
    assert precision > 0.95 and recall > 0.95
    assert pairs.where("rider_id >= other_rider_id OR match_probability NOT BETWEEN 0.5 AND 1").count() == 0
    assert rider_links.duplicate_accounts(accounts.limit(0)).count() == 0


def test_large_blocks_are_split_until_all_atoms_agree(spark, people):
    same = [(5000 + i, "Ann", "Lee", "1 Main St", "1990-01-02") for i in range(12)] + [(6000 + i, f"B{i}x", f"C{i}y", f"{i} Main St", "1990-01-02") for i in range(40)]
    rows = rider_links.comparable(spark.createDataFrame(people + same, ACCOUNTS))
    atoms = {r.rider_id: set(r.atoms) for r in rows.collect()}
    got = {tuple(r) for r in rider_links.candidate_pairs(rows, limit=10).collect()}
    every = {(a, b): atoms[a] & atoms[b] for a in atoms for b in atoms if a < b}
    assert got <= {p for p, shared in every.items() if len(shared) > 1}
    assert {p for p, shared in every.items() if len(shared) > 1 and min(p) < 5000} <= got
    assert {p for p in every if 5000 <= min(p) and max(p) < 6000} <= got
    assert not any(min(p) >= 6000 for p in got)


def test_spelling_and_birthdays(spark):
    rows = [(1, " ÉLOïse ", "O'Neil-x", "12 Long Avenue,  Apartment 3", "3/7/1985"), (2, "", "  ", None, "1985-07-03"), (3, "a", "b", "c", "19850703"), (4, "a", "b", "c", "soon")]
    got = rider_links.comparable(spark.createDataFrame(rows, ACCOUNTS)).orderBy("rider_id").collect()
    assert tuple(got[0])[1:5] == ("eloise", "oneilx", "12 long ave apt 3", "19850307")
    assert tuple(got[1])[1:5] == (None, None, None, "19850307") and got[2].birthday == "19850307" and got[3].birthday is None


def test_pairs_are_found_once_and_never_shuffled(spark, people):
    same = [(5000 + i, "Ann", "Lee", "1 Main St", "1990-01-02") for i in range(12)] + [(6000 + i, f"B{i}x", f"C{i}y", f"{i} Main St", "1990-01-02") for i in range(40)]
    rows = rider_links.comparable(spark.createDataFrame(people + same, ACCOUNTS)).checkpoint()
    for limit in (3, 10, 200):
        pairs = rider_links.candidate_pairs(rows, limit=limit, carried=rider_links.FIELDS)
        assert pairs.count() == pairs.select("rider_id", "other_rider_id").distinct().count() > 0
        plan = pairs._jdf.queryExecution().optimizedPlan().toString()
        assert plan.lstrip().startswith("Union") and "Aggregate" not in plan  # nothing gathers the pairs after the join
