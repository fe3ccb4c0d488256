"""Fingerprints that tell which sentences differ between two versions of a text.

Every sentence, ended by a mark or a line end, becomes a 64-bit digest.  Digests are thrown into the cells of an invertible Bloom lookup table: each is added to three cells, and a cell holds only how many digests it
got, their XOR and the XOR of their check sums.  Tables subtract cell by cell, so what two versions share
cancels out, and the differing digests can be peeled off: a cell left with a single digest gives it away, its
removal from its other cells leaves more such cells, and so on.  If too many digests differ for the size of a
table, peeling gets stuck and is tried again with a larger table.

A text's fingerprint is its table of a small fixed size.  To compare long texts, their digests are split by
hash into groups of a few, each with a table of its own, so that the work grows with the text's length and a
retry concerns one group only.  Everything is a Spark SQL expression over one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTENCE_END = r"[\n.!?]+\s*"
HASHES = 3
FINGERPRINT_WIDTH = 4
PER_GROUP = 8
# Cells per hash function, tried in turn.  Groups that beat the last are compared digest by digest.
WIDTHS = (6, 12, 24, 48)
PEEL_ROUNDS = 8


def digests(text: Column) -> Column:
    """The distinct digests of a text's sentences; none for a null or empty text."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), SENTENCE_END), lambda p: p != "")
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _item(digest: Column, sign: int, width: int) -> Column:
    """A digest with its check sum and its three cells, one in each third of the table."""
    cells = [(F.pmod(F.shiftright(digest, 20 * h), F.lit(width)) + h * width).cast("int").alias(f"c{h}") for h in range(HASHES)]
    return F.struct(F.lit(sign).alias("n"), digest.alias("x"), F.xxhash64(digest).alias("check"), *cells)


def _add(cell: Column, item: Column, sign: int = 1) -> Column:
    return F.struct(
        (cell["n"] + sign * item["n"]).alias("n"), cell["x"].bitwiseXOR(item["x"]).alias("x"),
        cell["check"].bitwiseXOR(item["check"]).alias("check"),
    )


def _cells(items: Column, width: int) -> Column:
    """The table of ``items``: an array of (n, x, check)."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("check"))
    third = lambda h: F.transform(
        F.sequence(F.lit(h * width), F.lit((h + 1) * width - 1)),
        lambda i: F.aggregate(F.filter(items, lambda t: t[f"c{h}"] == i), empty, lambda c, t: _add(c, t)),
    )
    return F.concat(*[third(h) for h in range(HASHES)])


def fingerprint(found: Column) -> Column:
    """The fingerprint of a text's digests: its table as hexadecimal text."""
    items = F.transform(found, lambda d: _item(d, 1, FINGERPRINT_WIDTH))
    table = _let(items, lambda items: _cells(items, FINGERPRINT_WIDTH))
    cell = lambda c: F.concat(F.lpad(F.hex(c["n"].cast("long")), 4, "0"), F.lpad(F.hex(c["x"]), 16, "0"))
    return F.lower(F.array_join(F.transform(table, cell), ""))


def _peeled(items: Column, width: int) -> Column:
    """The digests that the table of signed ``items`` gives away as (n, x), n being 1 or -1; null if stuck."""

    def step(s: Column, _: Column) -> Column:
        single = F.filter(s["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["check"] == F.xxhash64(c["x"])))
        found = F.array_distinct(F.transform(single, lambda c: F.struct(c["n"].alias("n"), c["x"].alias("x"))))

        def remove(new: Column) -> Column:
            full = F.transform(new, lambda t: _let(_item(t["x"], 1, width), lambda i: i.withField("n", t["n"])))

            def without(items: Column) -> Column:
                return F.transform(s["cells"], lambda c, i: F.aggregate(
                    F.filter(items, lambda t: (t["c0"] == i) | (t["c1"] == i) | (t["c2"] == i)), c, lambda a, t: _add(a, t, -1)
                ))

            return F.struct(_let(full, without).alias("cells"), F.concat(s["out"], new).alias("out"), F.lit(True).alias("go"))

        stop = F.struct(s["cells"].alias("cells"), s["out"].alias("out"), F.lit(False).alias("go"))
        return F.when(s["go"], _let(found, lambda new: F.when(F.size(new) == 0, stop).otherwise(remove(new)))).otherwise(s)

    none = F.array().cast("array<struct<n:int,x:bigint>>")
    start = F.struct(_cells(items, width).alias("cells"), none.alias("out"), F.lit(True).alias("go"))
    clear = lambda s: F.forall(s["cells"], lambda c: (c["n"] == 0) & (c["x"] == 0))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEEL_ROUNDS)), start, step, lambda s: F.when(clear(s), s["out"]))


def difference(a: Column, b: Column) -> Column:
    """The digests in only one of two arrays, as (n, x): n is 1 for those of ``a`` and -1 for those of ``b``."""
    groups = F.greatest(F.ceil((F.size(a) + F.size(b)) / PER_GROUP), F.lit(1)).cast("int")

    def of_group(g: Column) -> Column:
        mine = lambda side: F.filter(side, lambda d: F.pmod(F.shiftright(d, 40), groups) == g)

        def compare(pair: Column) -> Column:
            tries = []
            for width in WIDTHS:
                signed = F.concat(F.transform(pair["a"], lambda d: _item(d, 1, width)), F.transform(pair["b"], lambda d: _item(d, -1, width)))
                tries.append(_let(signed, lambda items: _peeled(items, width)))
            signed = lambda left, n: F.transform(left, lambda d: F.struct(F.lit(n).alias("n"), d.alias("x")))
            return F.coalesce(*tries, F.concat(signed(F.array_except(pair["a"], pair["b"]), 1), signed(F.array_except(pair["b"], pair["a"]), -1)))

        return _let(F.struct(mine(a).alias("a"), mine(b).alias("b")), compare)

    return F.flatten(F.transform(F.sequence(F.lit(0), groups - 1), of_group))


def likeness(a: Column, b: Column, differing: Column) -> Column:
    """The share of two texts' digests that both have, from how many differ; 1 for two texts without any."""
    total = F.size(a) + F.size(b)
    return F.coalesce(F.try_divide((total - F.size(differing)).cast("double"), total + F.size(differing)), F.lit(1.0))


def compare(pairs: DataFrame, left: str, right: str, out: str) -> DataFrame:
    """Add ``out``, the likeness (0 to 1) of the texts in the columns ``left`` and ``right``."""
    rows = pairs.withColumns({"__a": digests(F.col(left)), "__b": digests(F.col(right))})
    rows = rows.withColumn("__differ", difference(F.col("__a"), F.col("__b")))
    return rows.withColumn(out, likeness(F.col("__a"), F.col("__b"), F.col("__differ"))).drop("__a", "__b", "__differ")
