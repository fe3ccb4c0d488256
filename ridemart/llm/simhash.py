"""Near-duplicate documents by SimHash fingerprints, linked at a small bit distance.

A document's 64-bit fingerprint is the bitwise majority over the hashes of its word shingles, so
documents that share most shingles differ in few bits.  Fingerprints within three bits of each other
are found by hashing the balls around them so that they meet in the middle:

* of three differing bits one lies in some 16-bit block; leaving that block out leaves at most two;
* every fingerprint emits, for each left-out block, itself and all variants with one other bit flipped
  (half of what is left), so any two such fingerprints share a variant;
* variants are shuffled, and fingerprints that meet on one are compared in the left-out block.

The number of variants is the same for every fingerprint (196), whatever the number of documents.
Equal fingerprints are collapsed before, so thousands of copies count once.  Fingerprints that meet on a
variant are not compared pair by pair either: those on the same full 64-bit point are within two bits of
each other, those on points one bit apart within three, so it is enough to link each point's first
fingerprint to its others and to those of the 16 points next to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ridemart.llm.session import ensure_checkpoint_dir
from ridemart.operators.graph import connected_components

HASH_SEED = 42
MAX_DISTANCE = 3
BLOCK_BITS = 16
_LOW = np.uint64(0xFFFF)
# Links are reduced to a spanning forest whenever this many have been gathered.
LINKS_HELD = 1_000_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text: ASCII letters in lower case, words between ASCII white space, every shingle of
    ``shingle_words`` words counted as often as it occurs; a shorter text is one shingle, a text without
    words has fingerprint 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for lo in range(0, n, 8192):  # a long text is hashed piece by piece
        hashes = np.array(
            [digest(b" ".join(words[i:i + shingle_words]), HASH_SEED) for i in range(lo, min(n, lo + 8192))], "<u8"
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fp) for every document; ``fp`` holds the 64 bits in a signed long."""
    return _with_fingerprint(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")), shingle_words)


def _with_fingerprint(rows: DataFrame, shingle_words: int) -> DataFrame:
    """The rows (..., text) with ``fp`` in place of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.columns[-1]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(fps.view(np.int64))], names=[*batch.schema.names[:-1], "fp"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields[:-1], StructField("fp", LongType())]))


def _variants(fps: DataFrame) -> DataFrame:
    """(key, fp): each fingerprint under the key of each of its variants.

    A key is the fingerprint turned so that the left-out block comes last, with one or no other bit
    flipped and the block's number in the left-out bits.
    """
    balls = []
    for block in range(64 // BLOCK_BITS):
        turn = block * BLOCK_BITS
        turned = (
            F.shiftrightunsigned("fp", turn).bitwiseOR(F.shiftleft("fp", 64 - turn)) if turn else F.col("fp")
        )
        base = turned.bitwiseAND(F.lit(~0xFFFF)).bitwiseOR(F.lit(block).cast("long"))
        flips = [0] + [1 << b for b in range(BLOCK_BITS, 63)] + [-(1 << 63)]
        balls.append(F.transform(F.lit(flips), base.bitwiseXOR))
    return fps.select(F.explode(F.concat(*balls)).alias("key"), "fp")


def _turned(fp: np.ndarray, block: np.ndarray) -> np.ndarray:
    turn = block * np.uint64(BLOCK_BITS)
    return (fp >> turn) | (fp << ((np.uint64(64) - turn) % np.uint64(64)))


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as join the same fingerprints: each one to the smallest of its component."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    low = np.arange(len(ids))
    while True:
        new = low.copy()
        m = np.minimum(low[x], low[y])
        for side in (x, y, low[x], low[y]):
            np.minimum.at(new, side, m)
        new = new[new]
        if np.array_equal(new, low):
            break
        low = new
    moved = low != np.arange(len(ids))
    return ids[moved], ids[low[moved]]


def _meetings(key: np.ndarray, fp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints that meet in whole groups of equal keys, sorted by key."""
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    size = np.diff(np.r_[first, len(key)])
    met = np.repeat(size > 1, size)
    group = np.repeat(np.arange(len(first)), size)[met].astype(np.uint64)
    key, fp = key[met], fp[met]
    if not len(key):
        return fp, fp
    turned = _turned(fp, key & _LOW)
    exact = ((turned ^ key) >> np.uint64(BLOCK_BITS)) == 0
    # a point is a group and a value of the left-out block; an unflipped variant may flip a bit there instead
    point = (group << np.uint64(BLOCK_BITS)) | (turned & _LOW)
    bits = np.uint64(1) << np.arange(BLOCK_BITS, dtype=np.uint64)
    point = np.concatenate([point, (point[exact][:, None] ^ bits).ravel()])
    fp = np.concatenate([fp, np.repeat(fp[exact], BLOCK_BITS)])
    order = np.lexsort((fp, point))
    point, fp = point[order], fp[order]
    start = np.r_[True, point[1:] != point[:-1]]
    head = fp[start][np.cumsum(start) - 1]
    places, heads = point[start], fp[start]
    a, b = [fp], [head]
    for bit in bits:
        to = places | bit
        at = np.minimum(np.searchsorted(places, to), len(places) - 1)
        near = (places[at] == to) & (places != to)
        a.append(heads[near])
        b.append(heads[at[near]])
    a, b = np.concatenate(a), np.concatenate(b)
    close = (a != b) & (np.bitwise_count(a ^ b) <= MAX_DISTANCE)
    return a[close], b[close]


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spanning links of the fingerprints that meet in one partition, read in order of the keys."""
    none = np.empty(0, np.uint64)
    rest_key, rest_fp = none, none
    held = [(none, none)]

    def take(key, fp):
        held.append(_meetings(key, fp))
        if sum(len(x) for x, _ in held) > LINKS_HELD:
            held[:] = [_forest(*map(np.concatenate, zip(*held)))]

    for batch in batches:
        key = np.concatenate([rest_key, batch.column(0).to_numpy().view(np.uint64)])
        fp = np.concatenate([rest_fp, batch.column(1).to_numpy().view(np.uint64)])
        if not len(key):
            continue
        cut = len(key) - int(np.argmax(key[::-1] != key[-1])) if key[0] != key[-1] else 0  # the last group may go on
        rest_key, rest_fp = key[cut:], fp[cut:]
        if cut:
            take(key[:cut], fp[:cut])
    if len(rest_key):
        take(rest_key, rest_fp)
    a, b = _forest(*map(np.concatenate, zip(*held)))
    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["src", "dst"])


def near_links(fps: DataFrame) -> DataFrame:
    """(src, dst): links that join all distinct fingerprints ``fp`` within three bits of each other, directly
    or through others.

    Distinct fingerprints are a small table until each becomes its variants.  Adaptive execution would gather them
    in a few tasks, so they are dealt out once more, by another hash and over a fixed number of partitions.
    """
    partitions = int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = fps.select("fp").distinct().repartition(partitions, F.xxhash64("fp"))
    met = _variants(distinct).repartition("key").sortWithinPartitions("key")
    return met.mapInArrow(_link, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints link at three or fewer differing bits.

    Returns (doc_id, fingerprint, component_id) with one row per input row: the fingerprint as 16
    hexadecimal digits and the smallest id of all documents reachable over such links, its own included.
    Null texts count as empty; texts without words share fingerprint zero.  Rows that repeat an id stay
    repeated; rows with a null id keep a null id and never name a group that has another id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    fps = fingerprints(docs, shingle_words, id_col, text_col).checkpoint(eager=True)
    return _grouped(fps).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _grouped(fps: DataFrame) -> DataFrame:
    """The rows (id, fp, ...) with the smallest ``id`` of their group as ``component_id``."""
    parts = connected_components(near_links(fps)).withColumnsRenamed({"id": "fp", "component": "root"})
    firsts = fps.groupBy("fp").agg(F.min("id").alias("first"))
    known = firsts.join(parts, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    names = known.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = known.join(names, "root").select("fp", "component_id")
    return fps.join(groups, "fp")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, row_col: str = "doc_id") -> DataFrame:
    """The documents without near-duplicates: of every group only the row with the smallest id stays, one without an
    id only if no other has one.  ``row_col`` tells rows apart where ids are null or repeated."""
    ensure_checkpoint_dir(docs.sparkSession)
    name = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").cast("long").alias("doc_id"), F.col(row_col).alias("row"))
    rows = docs.select(name.alias("id"), F.col("text").cast("string").alias("text"))
    extra = _grouped(_with_fingerprint(rows, shingle_words).checkpoint(eager=True)).where("id != component_id")
    return docs.join(extra.select(F.col("id.row").alias("__extra")), docs[row_col] == F.col("__extra"), "left_anti")
