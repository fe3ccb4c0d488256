"""Rider accounts that likely belong to one person, by probabilistic record linkage.

1. Names, address and birthday are reduced to a common spelling and to atoms: house number, start of the street's name,
   year of birth, day and month, start of each name.
2. Accounts that share two atoms are compared.  A block of accounts with the same two atoms may be large, so blocks above
   a bound are split by a third atom, then a fourth and so on, and are never compared as a whole.
3. Each pair gets a level of agreement per field.  There are few patterns of levels, so expectation-maximisation over
   their counts finds how often each level occurs among pairs of one person and among others (the model of Fellegi
   and Sunter, "A Theory for Record Linkage", 1969), and with it each pattern's probability of a match.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from itertools import combinations
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart import storage

BLOCK_LIMIT = 200
MOST_ATOMS = 6
# A part of an account's atoms is a number with one bit per atom.  Each part of two or more has a bit of its own, small parts first.
_PARTS = sorted((p for p in range(1 << MOST_ATOMS) if p.bit_count() > 1), key=lambda p: (p.bit_count(), p))
PART_BITS = [1 << _PARTS.index(p) if p in _PARTS else 0 for p in range(1 << MOST_ATOMS)]
PARTS_INSIDE = [sum(PART_BITS[p] for p in _PARTS if p & whole == p) for whole in range(1 << MOST_ATOMS)]
FIELDS = ["first_name", "last_name", "address", "birthday"]
STREET_WORDS = {"street": "st", "avenue": "ave", "boulevard": "blvd", "road": "rd", "lane": "ln", "drive": "dr", "court": "ct", "place": "pl", "apartment": "apt"}
# Latin letters with marks and the plain letters they consist of
MARKED = {c: unicodedata.normalize("NFD", c)[0] for c in map(chr, [*range(0xDF, 0x250), *range(0x1E00, 0x1F00)]) if len(unicodedata.normalize("NFD", c)) > 1}
EXACT, CLOSE, APART, MISSING = 3, 2, 1, 0


def spelling(text: str) -> Column:
    """Lower case, without marks, punctuation and spare spaces; null if nothing is left."""
    plain = F.translate(F.lower(text), "".join(MARKED), "".join(MARKED.values()))
    plain = F.trim(F.regexp_replace(F.regexp_replace(plain, r"[^\p{L}\p{N}\s]", ""), r"\s+", " "))
    return F.when(plain != "", plain)


def birthday_digits(text: str) -> Column:
    """Year, then day and month with the smaller first, as eight digits: days and months are often written the
    other way round.  Null unless the text holds a four-digit year and both others."""
    t = F.trim(F.col(text))
    first = r"^(\d{4})\D?(\d{1,2})\D?(\d{1,2})$"
    last = r"^(\d{1,2})\D(\d{1,2})\D(\d{4})$"
    starts = t.rlike(first)
    pick = lambda a, b: F.when(starts, F.regexp_extract(t, first, a)).otherwise(F.regexp_extract(t, last, b))
    one, other = (F.lpad(x, 2, "0") for x in (pick(2, 1), pick(3, 2)))
    return F.when(starts | t.rlike(last), F.concat(pick(1, 3), F.least(one, other), F.greatest(one, other)))


def comparable(accounts: DataFrame) -> DataFrame:
    """(rider_id, the four fields in common spelling, atoms)."""
    address = spelling("address")
    for long, short in STREET_WORDS.items():
        address = F.regexp_replace(address, rf"\b{long}\b", short)
    rows = accounts.select("rider_id", spelling("first_name").alias("first_name"), spelling("last_name").alias("last_name"), address.alias("address"), birthday_digits("birthday_date").alias("birthday"))
    part = lambda kind, text: F.when(text != "", F.concat(F.lit(kind), text))
    atoms = F.array(
        part("h", F.regexp_extract("address", r"(\d+)", 1)), part("s", F.substring(F.regexp_extract("address", r"(\p{L}+)", 1), 1, 4)),
        part("y", F.substring("birthday", 1, 4)), part("d", F.substring("birthday", 5, 4)),
        part("n", F.substring("first_name", 1, 3)), part("n", F.substring("last_name", 1, 3)),
    )
    return rows.withColumn("atoms", F.array_sort(F.array_distinct(F.array_compact(atoms))))


def _blocks(rows: DataFrame, limit: int) -> DataFrame:
    """(rider_id, key, part, whole, large): the blocks in which each account is compared.

    ``part`` tells which of the account's atoms the block shares, one bit each.  An account that is ``whole`` meets all
    others of the block; in ``large`` blocks the rest don't meet each other.
    """
    bit = lambda i: F.call_function("shiftleft", F.lit(1), i)
    pairs = F.array(*[F.lit(1 << i | 1 << j) for i, j in combinations(range(MOST_ATOMS), 2)])
    parts = rows.select("rider_id", "atoms", F.explode(F.filter(pairs, lambda p: p < bit(F.size("atoms")))).alias("part"))
    found = None
    for size in range(2, MOST_ATOMS + 1):
        key = F.xxhash64(F.filter("atoms", lambda _, i: F.col("part").bitwiseAND(bit(i)) != 0))
        keyed = parts.select("rider_id", "part", key.alias("key"), (F.size("atoms") == size).alias("whole"))
        members = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
        shared = keyed.join(members, "key").select("rider_id", "key", "part", "whole", (F.col("members") > limit).alias("large")).checkpoint()
        compared = (shared if size > 3 else shared.where("NOT large")).withColumn("whole", F.expr("whole OR NOT large"))
        found = compared if found is None else found.union(compared)
        large = shared.where("large")
        if size == MOST_ATOMS or large.isEmpty():
            break
        further = F.filter(F.transform("atoms", lambda _, i: bit(i)), lambda b: b > F.col("part"))
        parts = large.select("rider_id", "part").join(rows.select("rider_id", "atoms"), "rider_id")
        parts = parts.select("rider_id", "atoms", F.explode(F.transform(further, lambda b: b + F.col("part"))).alias("part"))
    return found


def candidate_pairs(rows: DataFrame, limit: int = BLOCK_LIMIT, carried: Sequence[str] = ()) -> DataFrame:
    """(rider_id, other_rider_id): accounts that share atoms, each pair once.  With ``carried`` columns, ``a`` and ``b`` hold
    those of both accounts.

    Blocks of more than ``limit`` accounts are split by every further atom.  Only accounts that agree in all of their
    four or more atoms are compared in larger blocks, and they are likely duplicates anyway.

    Two accounts may meet in many blocks.  Each account knows in which it is compared, so the first block that both share
    is found from the two rows alone, and pairs needn't be stored or shuffled to drop repeated ones.
    """
    table = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    bits, inside = table(PART_BITS), table(PARTS_INSIDE)
    blocks = _blocks(rows, limit)
    places = blocks.groupBy("rider_id").agg(
        F.bit_or(F.when(F.col("whole"), F.get(bits, F.col("part"))).otherwise(F.lit(0).cast("long"))).alias("compared"),
        F.collect_list(F.struct("key", "part", "whole", "large")).alias("places"),
    )
    own = F.struct(*carried) if carried else F.lit(0)
    accounts = rows.select("rider_id", F.transform("atoms", lambda a: F.xxhash64(a)).alias("atoms"), own.alias("own")).join(places, "rider_id").checkpoint()
    accounts = accounts.select("rider_id", "atoms", "own", "compared", F.inline("places"))

    def blocks_of(x: str, y: str) -> Column:
        """The blocks in which account x is compared with y."""
        common = sum(F.coalesce(F.array_contains(f"{y}.atoms", F.get(f"{x}.atoms", F.lit(i))), F.lit(False)).cast("int") * (1 << i) for i in range(MOST_ATOMS))
        return F.col(f"{x}.compared").bitwiseAND(F.get(inside, common))

    def first(x: str, y: str) -> Column:
        here = F.get(bits, F.col(f"{x}.part"))
        return blocks_of(x, y).bitwiseAND(here * 2 - 1) == here

    met = lambda x, y: F.when(blocks_of(x, y) != 0, first(x, y)).otherwise(first(y, x))
    same = F.col("x.key") == F.col("y.key")
    x_first = F.col("x.rider_id") < F.col("y.rider_id")
    found = None
    for left, right, once in (
        (accounts.where("NOT large"), accounts.where("NOT large"), x_first & first("x", "y")),
        (accounts.where("large AND whole"), accounts.where("large"), F.when(x_first, met("x", "y")).otherwise(F.expr("NOT y.whole AND x.rider_id != y.rider_id") & met("y", "x"))),
    ):
        pairs = left.alias("x").join(right.alias("y"), same & once)
        side = lambda column: (F.when(x_first, F.col(f"x.{column}")).otherwise(F.col(f"y.{column}")), F.when(x_first, F.col(f"y.{column}")).otherwise(F.col(f"x.{column}")))
        ids, owns = side("rider_id"), side("own")
        pairs = pairs.select(ids[0].alias("rider_id"), ids[1].alias("other_rider_id"), *([owns[0].alias("a"), owns[1].alias("b")] if carried else []))
        found = pairs if found is None else found.union(pairs)
    return found


def _level(a: Column, b: Column, close: Column) -> Column:
    return F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EXACT).when(close, CLOSE).otherwise(APART)


def _name_level(a: Column, b: Column) -> Column:
    shorter = F.least(F.length(a), F.length(b))
    initial = (shorter == 1) & (F.substring(a, 1, 1) == F.substring(b, 1, 1))
    return _level(a, b, initial | (F.when(shorter < 6, F.levenshtein(a, b, 1) >= 0).otherwise(F.levenshtein(a, b, 2) >= 0)))


def agreement(pairs: DataFrame) -> DataFrame:
    """The pairs with a level of agreement per field of ``a`` and ``b``; names in the wrong order agree closely at best."""
    a, b = (lambda f: F.col(f"a.{f}")), (lambda f: F.col(f"b.{f}"))
    names = {"first_name": ("first_name", "last_name"), "last_name": ("last_name", "first_name")}
    levels = pairs.select(
        "rider_id", "other_rider_id",
        *[_name_level(a(f), b(same)).alias(f"{f}_straight") for f, (same, _) in names.items()],
        *[F.least(_name_level(a(f), b(other)), F.lit(CLOSE)).alias(f"{f}_crossed") for f, (_, other) in names.items()],
        _level(a("address"), b("address"), F.levenshtein(a("address"), b("address"), 3) >= 0).alias("address"),
        _level(a("birthday"), b("birthday"), F.levenshtein(a("birthday"), b("birthday"), 1) >= 0).alias("birthday"),
    )
    crossed = F.expr("first_name_crossed + last_name_crossed > first_name_straight + last_name_straight")
    return levels.select("rider_id", "other_rider_id", *[F.when(crossed, F.col(f"{f}_crossed")).otherwise(F.col(f"{f}_straight")).alias(f) for f in names], "address", "birthday")


def match_probabilities(patterns: dict[tuple[int, ...], int], rounds: int = 200) -> dict[tuple[int, ...], float]:
    """The probability of a match for each pattern of levels, from how often each occurs."""
    levels = range(4)
    start = {EXACT: 0.6, CLOSE: 0.3, APART: 0.05, MISSING: 0.05}
    total = sum(patterns.values())
    match = [dict(start) for _ in FIELDS]
    other = [{v: (1 + sum(n for p, n in patterns.items() if p[i] == v)) / (4 + total) for v in levels} for i in range(len(FIELDS))]
    share, probability = 0.1, {}
    for _ in range(rounds):
        for p in patterns:
            yes = share * prod(match[i][v] for i, v in enumerate(p))
            no = (1 - share) * prod(other[i][v] for i, v in enumerate(p))
            probability[p] = yes / (yes + no)
        matches = sum(probability[p] * n for p, n in patterns.items())
        share = (matches + 0.1) / (total + 1)
        for i in range(len(FIELDS)):
            for v in levels:
                of_match = sum(probability[p] * n for p, n in patterns.items() if p[i] == v)
                every = sum(n for p, n in patterns.items() if p[i] == v)
                match[i][v] = (of_match + start[v]) / (matches + 1)
                other[i][v] = (every - of_match + 0.25) / (total - matches + 1)
    return probability


def duplicate_accounts(accounts: DataFrame, least: float = 0.5) -> DataFrame:
    """(rider_id, other_rider_id, match_probability): pairs of accounts that belong to one person with a probability of at
    least ``least``, the smaller id first.

    ``accounts`` has one row per rider_id.  Case, accents, punctuation and outer white space don't matter; an unreadable
    birthday counts as missing.
    """
    rows = comparable(accounts).checkpoint()
    # there are far more pairs than accounts: in columns of small numbers they take a few bytes each
    compared = storage.stored_once(agreement(candidate_pairs(rows, carried=FIELDS)), "compared_accounts")
    counts = compared.groupBy(*FIELDS).count().collect()  # at most 4 levels in each of 4 fields
    probabilities = match_probabilities({tuple(r[:4]): r[4] for r in counts})
    likely = [(*p, v) for p, v in probabilities.items() if v >= least]
    schema = ", ".join(f"{f} int" for f in FIELDS) + ", match_probability double"
    found = compared.join(F.broadcast(accounts.sparkSession.createDataFrame(likely, schema)), FIELDS)
    return found.select("rider_id", "other_rider_id", "match_probability")


def precision_and_recall(pairs: DataFrame, known: DataFrame, seconds: DataFrame) -> DataFrame:
    """How well ``pairs`` find the ``known`` ones (rider_id, other_rider_id), judged on the pairs that hold one of the
    accounts ``seconds`` (rider_id)."""
    key = ["rider_id", "other_rider_id"]
    holds = lambda side: pairs.select(*key).join(seconds.select(F.col("rider_id").alias(side)), side, "left_semi").select(*key)
    held = holds(key[0]).union(holds(key[1])).distinct().join(known.select(*key, F.lit(1).alias("right")), key, "left")
    counts = held.select("right", F.lit(1).alias("found"), F.lit(None).alias("known")).union(known.select(F.lit(None), F.lit(None), F.lit(1)))
    return counts.agg((F.sum("right") / F.sum("found")).alias("precision"), (F.sum("right") / F.sum("known")).alias("recall"))
