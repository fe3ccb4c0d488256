"""Near-duplicate documents by circulant MinHash signatures, confirmed on whole sets of shingles.

A signature needs one random order of all shingles per coordinate.  Here two permutations give them all: the
first scatters the shingles over a circle of 2^32 places, the second ranks the places, and turning it by one
place more for each coordinate gives the next order.  A coordinate is the smallest rank among a document's
shingles; two documents share it with the probability of their likeness.

Coordinates are cut into bands.  Documents with an equal band share a bucket:

* equal sets are collapsed first, so thousands of copies count once;
* every member of a bucket is compared with its central set, the one that meets most others in all its buckets.
  This joins the near copies of one text, and takes one comparison per member however large a bucket is;
* members of one bucket that are still apart may be linked with each other.  What they have in common with their
  central set says nothing about that, so they are matched by their differences from it: two linked sets share
  a good part of those, one of the rarest first among them.  No link is lost by this, and few pairs are left.

Every link is confirmed on the full sets of shingles.  At the likeness asked for, a pair shares no band at all
in less than one case in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemart.llm.session import ensure_checkpoint_dir
from ridemart.operators.graph import connected_components

BANDS = 44
ROWS = 8
# Sets compared with one other set by one task.
COMPARED_PER_PART = 2_000
WORDS_REMEMBERED = 1 << 20
# Up to this many sets to compare (some 60 bytes each) are sent to all tasks; more are shuffled.
BROADCAST_ROWS = 200_000
_ODD = np.random.default_rng(11).integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    """64-bit hashes of words, remembered for the words of one task."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: bytes | None, shingle_words: int, hashes: dict) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit numbers; a text with fewer words is one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    shingles = np.full(n, size, np.uint64)
    for i in range(size):
        shingles += h[i:i + n] * _ODD[i]
        shingles ^= shingles >> np.uint64(29)
    shingles.sort()
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def _rank(places: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the circle of 2^32 places."""
    places *= np.uint32(first)
    places ^= places >> np.uint32(15)
    places *= np.uint32(second)
    places ^= places >> np.uint32(16)
    return places


def signature(shingles: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The circulant MinHash coordinates of a set with at least one shingle."""
    places = _rank((shingles ^ (shingles >> np.uint64(32))).astype(np.uint32), 0x2C1B3C6D, 0x297A2D39)
    turns = np.arange(size, dtype=np.uint32)[:, None]
    lowest = np.full(size, 0xFFFFFFFF, np.uint32)
    for lo in range(0, len(places), 256):
        np.minimum(lowest, _rank(places[lo:lo + 256] + turns, 0x85EBCA6B, 0xC2B2AE35).min(1), out=lowest)
    return lowest


def _band_keys(coordinates: np.ndarray) -> np.ndarray:
    keys = (coordinates.reshape(BANDS, ROWS).astype(np.uint64) * _ODD[:ROWS]).sum(1, dtype=np.uint64)
    return (keys ^ (np.arange(BANDS, dtype=np.uint64) * _ODD[ROWS])).view(np.int64)


def sketches(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(id, n, digest, bands) for every row of (id, text): the number of distinct shingles, a digest of the whole
    set and the keys of its bands; texts without words have neither digest nor bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            n, digests, bands = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                shingles = shingle_set(text.as_py(), shingle_words, hashes)
                n.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                bands.append(_band_keys(signature(shingles)) if len(shingles) else None)
            columns = [batch.column(0), pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "digest", "bands"])

    return docs.mapInArrow(run, "id long, n long, digest binary, bands array<long>")


def compare(pairs: DataFrame, sets: DataFrame, docs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """(head, node, linked, n_head, n, differences) for pairs of sets (head, node, crowded), by their full sets.

    ``linked`` tells whether they are as alike as asked; ``differences`` holds the shingles that only one of them has,
    for crowded pairs only.  Each head is sent once to every task that compares sets with it, and each other set once
    per head.  ``sets`` names a document (id) and the digest for every node.
    """
    heads = pairs.groupBy("head").agg(F.ceil(F.count("*") / COMPARED_PER_PART).alias("parts"))
    members = pairs.join(heads, "head").select("head", F.pmod(F.xxhash64("node"), "parts").alias("part"), "node", "crowded")
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    every = heads.select("head", parts, F.col("head").alias("node"), F.lit(False).alias("crowded"))
    wanted = every.union(members).join(sets.select("node", "id", "digest"), "node").checkpoint()
    few = wanted.count() <= BROADCAST_ROWS  # then the texts needn't move to be found
    texts = docs.join(F.broadcast(wanted) if few else wanted, "id").select("head", "part", "node", "crowded", "digest", "text")
    dealt = texts.repartition("head", "part").sortWithinPartitions("head", "part", F.col("node") != F.col("head"), "node")
    kinds = {"head": pa.int64(), "node": pa.int64(), "linked": pa.bool_(), "n_head": pa.int64(), "n": pa.int64(), "differences": pa.list_(pa.int64())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        head, of_head, last = None, None, None
        for batch in batches:
            found = []
            names, nodes, crowded = (batch.column(i).to_pylist() for i in (0, 2, 3))
            for name, node, several, digest, text in zip(names, nodes, crowded, batch.column(4), batch.column(5).cast(pa.binary())):
                if (name, node) == last:
                    continue  # a repeated row
                shingles = shingle_set(text.as_py(), shingle_words, hashes)
                if xxhash.xxh3_128_digest(shingles.tobytes()) != digest.as_py():
                    continue  # another text under the same id
                last = name, node
                if node == name:
                    head, of_head = name, shingles
                elif head == name:
                    apart = np.setxor1d(of_head, shingles, assume_unique=True)
                    linked = len(apart) * (100 + percent) <= (100 - percent) * (len(of_head) + len(shingles))
                    found.append((name, node, linked, len(of_head), len(shingles), apart.view(np.int64) if several else None))
            columns = zip(*found) if found else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], names=list(kinds))

    return dealt.mapInArrow(run, "head long, node long, linked boolean, n_head long, n long, differences array<long>")


def _central(sets: DataFrame) -> DataFrame:
    """(key, size, head, node): the members of each bucket with several sets beside its central one, the head."""
    buckets = sets.select("node", F.explode("bands").alias("key"))
    shared = buckets.withColumn("size", F.count("*").over(Window.partitionBy("key"))).where("size > 1").checkpoint()
    met = shared.groupBy("node").agg(F.sum(F.col("size") - 1).alias("met"))
    heads = shared.join(met, "node").groupBy("key").agg(F.max_by("node", F.struct("met", "node")).alias("head"))
    return shared.join(heads, "key").where("node != head").select("key", "size", "head", "node")


def _rarest(apart: DataFrame, percent: int) -> DataFrame:
    """(head, shingle, early, set): the differences from its head by which each set can be found, rarest first.

    Let x and y be linked, d(x) and d(y) their differences from one head, and y not linked with the head.  Then d(x) has
    fewer than (|d(x)| + r (|x| - |head|)) / 2 shingles that d(y) lacks, r being (100 - percent) / (100 + percent).  So in
    any order that both keep, the first one they share is among as many of d(x): these are ``early``.  If x is linked
    with the head, that doesn't bound d(y), of which y's own size allows (100 - percent) / percent |y| to be missing.
    """
    shingles = apart.select("head", "node", F.explode("differences").alias("shingle"))
    counted = shingles.withColumn("holders", F.count("*").over(Window.partitionBy("head", "shingle")))
    ordered = counted.groupBy("head", "node").agg(
        F.count_if(F.col("holders") == 1).alias("alone"),
        F.sort_array(F.collect_list(F.when(F.col("holders") > 1, F.struct("holders", "shingle")))).alias("common"),
    )
    size = F.size("differences").cast("long")
    early = F.ceil((size * (100 + percent) + (F.col("n") - F.col("n_head")) * (100 - percent)) / (2 * (100 + percent)))
    late = F.when(F.col("linked"), early).otherwise(F.greatest(early, F.floor(F.col("n") * (100 - percent) / percent) + 1))
    known = apart.select("head", "node", "component", "linked", "n", size.alias("size"), early.alias("early"), late.alias("late"))
    rest = (F.greatest(F.lit(0), F.col("size") - F.col(side)).alias(f"after_{side}") for side in ("early", "late"))
    first = F.slice("common", 1, F.greatest(F.lit(0), F.col("late") - F.col("alone")).cast("int"))
    placed = ordered.join(known, ["head", "node"]).select(
        "head", "alone", "early", F.struct("node", "component", "linked", "n", "size", *rest).alias("set"), F.posexplode(first).alias("place", "at"))
    return placed.select("head", "at.shingle", (F.col("alone") + F.col("place") < F.col("early")).alias("early"), "set")


def _still_possible(apart: DataFrame, percent: int) -> DataFrame:
    """(head, node): the pairs of sets in different components whose differences from a common head allow a link."""
    rarest = _rarest(apart, percent).checkpoint()
    one = rarest.where("early").select("head", "shingle", F.col("set").alias("a"))
    other = rarest.select("head", "shingle", "early", F.col("set").alias("b"))
    pairs = one.join(other, ["head", "shingle"]).where(
        "a.component != b.component AND IF(early, a.node < b.node, a.linked AND NOT b.linked)")
    ordered = pairs.select("head", F.least("a.node", "b.node").alias("low"), F.greatest("a.node", "b.node").alias("high"), "a", "b")
    shared = ordered.groupBy("head", "low", "high").agg(F.count("*").alias("shared"), F.first("a").alias("a"), F.first("b").alias("b"))
    outside = F.expr("IF(a.linked OR b.linked, greatest(a.after_late, b.after_late), greatest(a.after_early, b.after_early))")
    missing = F.expr("a.size + b.size") - 2 * (F.col("shared") + outside)
    possible = shared.where(missing * (100 + percent) <= F.expr("a.n + b.n") * (100 - percent))
    return possible.select(F.col("low").alias("head"), F.col("high").alias("node")).distinct()


def link_sets(sets: DataFrame, docs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """(node, component) for all sets that are linked with another one."""
    members = _central(sets).checkpoint()
    pairs = members.groupBy("head", "node").agg(F.max(F.col("size") > 2).alias("crowded"))
    compared = compare(pairs, sets, docs, percent, shingle_words).checkpoint()
    links = compared.where("linked").select(F.col("head").alias("src"), F.col("node").alias("dst"))
    groups = connected_components(links).withColumnRenamed("id", "node")

    grouped = members.where("size > 2").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    open_sets = grouped.join(several, "key", "left_semi").select("head", "node", "component").distinct()
    apart = compared.join(open_sets, ["head", "node"]).checkpoint()
    possible = _still_possible(apart, percent).withColumn("crowded", F.lit(False)).checkpoint()
    if possible.isEmpty():
        return groups
    more = compare(possible, sets, docs, percent, shingle_words).where("linked").select("head", "node").checkpoint()
    return groups if more.isEmpty() else connected_components(links.union(more)).withColumnRenamed("id", "node")


def near_duplicates(docs: DataFrame, percent: int = 85, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that share at least ``percent`` % of their distinct shingles.

    Returns (doc_id, n_shingles, component_id, kept) with one row per input row.  ``component_id`` is the smallest id
    reachable over such links, the row's own included, and ``kept`` marks the documents that bear it.  Words are
    separated by ASCII white space and compare without the case of ASCII letters; a text with fewer words than
    a shingle is one shingle.  Null texts and texts without words are linked with nothing.  Rows that repeat an id
    are judged by their own texts.  Rows without an id are linked with nothing and kept, with a null component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    every = sketches(docs, shingle_words).checkpoint()
    sets = every.where("id IS NOT NULL AND digest IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("id"), F.any_value("n").alias("n"), F.any_value("bands").alias("bands")
    ).withColumn("node", F.monotonically_increasing_id()).checkpoint()
    linked = link_sets(sets, docs, percent, shingle_words)
    known = sets.select("node", "digest", "id").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = known.groupBy("component").agg(F.min("id").alias("lowest"))
    groups = known.join(names, "component").select("digest", "lowest")
    component = F.when(F.col("id").isNotNull(), F.coalesce("lowest", "id"))
    return every.join(groups, "digest", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
