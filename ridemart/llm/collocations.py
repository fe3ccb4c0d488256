"""Phrases whose words occur together far more often than apart, found with weighted acyclic automata.

A count transducer reads a phrase word by word and gives its number of occurrences.  It is a tree of arcs: first
words, second words below them, third words below those, each arc with a weight.

* Every shard of text (a bounded number of words within one task) sorts its phrases and builds the transducer
  from them in order: a new arc starts wherever a phrase departs from the one before.
* Transducers are cut by ranges of prefixes.  A prefix is a phrase's first two words, and prefixes are ordered by
  hash, which gives even ranges however often one word starts a phrase.
* The transducers of one range are united: equal paths become one, their weights are added.  Only paths with the
  asked number of occurrences go on.  No part of a phrase is rarer than the phrase, so all parts of those are there.
* A phrase's parts are looked up by composing two transducers, one from phrases to their parts and one from parts
  to counts, which in Spark is a join on the part.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemart.llm.session import ensure_checkpoint_dir

LONGEST = 3
WORDS_PER_SHARD = 2_500_000
CHARS_PER_RANGE = 32_000_000
# A long text is read in slices of about this many bytes, cut between pieces.
SLICE = 1 << 20
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_UPPER = bytes(range(65, 91))
_PLAIN = bytes.maketrans(_UPPER + _BREAKS + b"\t", _UPPER.lower() + b"\n" * len(_BREAKS) + b" ")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)

TRANSDUCER = "lang string, prefixes long, words binary, one binary, two binary, three binary"


def _slices(text: bytes) -> Iterator[bytes]:
    """A text in lower case with line feeds between its pieces, in slices of whole pieces."""
    text = text.translate(_PLAIN)
    start = 0
    while start < len(text):
        end = len(text) if len(text) - start <= SLICE else text.rfind(b"\n", start, start + SLICE)
        if end <= start:
            end = text.find(b"\n", start + SLICE)
            end = len(text) if end < 0 else end
        yield text[start:end]
        start = end + 1


def _packed(columns: list[np.ndarray]) -> bytes:
    """Columns of whole numbers, each in as few bytes as its greatest value needs."""
    parts = []
    for column in columns:
        column = column.astype(np.min_scalar_type(int(column.max(initial=0))))
        parts += [column.dtype.char.encode(), len(column).to_bytes(8, "little"), column.tobytes()]
    return b"".join(parts)


def _unpacked(data: bytes) -> list[np.ndarray]:
    columns, at = [], 0
    while at < len(data):
        dtype, n = np.dtype(data[at:at + 1].decode()), int.from_bytes(data[at + 1:at + 9], "little")
        columns.append(np.frombuffer(data, dtype, n, at + 9).astype(np.uint64))
        at += 9 + n * dtype.itemsize
    return columns


class Shard:
    """The words of one language within a shard, in order; 0 stands for the end of a piece."""

    def __init__(self) -> None:
        self.numbers = defaultdict(count().__next__)
        self.numbers[b"\n"], self.numbers[b""]
        self.words = array("I")

    def add(self, piece: bytes) -> None:
        self.words.extend(map(self.numbers.__getitem__, piece.replace(b"\n", b" \n ").split(b" ")))
        self.words.append(0)

    def transducers(self, ranges: int) -> Iterator[tuple]:
        """(range, words, one, two, three): the count transducer, cut by ranges of prefixes."""
        w = np.frombuffer(self.words, np.uint32)
        w = np.concatenate([w[w != 1], [0, 0]]).astype(np.uint64)
        names = np.array([*self.numbers], object)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, len(names))
        one, n_one = np.unique(w[w > 0], return_counts=True)
        at = np.flatnonzero((w[:-1] > 0) & (w[1:] > 0))
        two, path, n_two = np.unique(w[at] << _HALF | w[at + 1], return_inverse=True, return_counts=True)
        goes_on = w[at + 2] > 0
        three, n_three = np.unique(path[goes_on].astype(np.uint64) << _HALF | w[at + 2][goes_on], return_counts=True)
        of_one = hashes[one] % np.uint64(ranges)
        mixed = (hashes[two >> _HALF] * _MIX) ^ hashes[two & _LOW]
        of_two = (mixed ^ (mixed >> _HALF)) % np.uint64(ranges)
        of_three = of_two[three >> _HALF]
        orders = [np.argsort(x, kind="stable") for x in (of_one, of_two, of_three)]
        cuts = [np.searchsorted(x[o], np.arange(ranges + 1)) for x, o in zip((of_one, of_two, of_three), orders)]
        place = np.empty(len(two), np.int64)
        place[orders[1]] = np.arange(len(two))
        for r in range(ranges):
            i, j, k = (o[c[r]:c[r + 1]] for o, c in zip(orders, cuts))
            if not len(i) and not len(j):
                continue
            first, second, third = two[j] >> _HALF, two[j] & _LOW, three[k] & _LOW
            used, local = np.unique(np.concatenate([one[i], first, second, third]), return_inverse=True)
            a, b, c, d = np.split(local, np.cumsum([len(i), len(j), len(j)]))
            above = place[three[k] >> _HALF] - cuts[1][r]
            yield (r, b"\n".join(names[used]), _packed([a, n_one[i]]), _packed([b, c, n_two[j]]), _packed([above, d, n_three[k]]))


def count_transducers(docs: DataFrame, ranges: int) -> DataFrame:
    """The transducers of all shards of (lang, text), one row per shard, language and range of prefixes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = defaultdict(Shard)

        def built() -> Iterator[pa.RecordBatch]:
            for lang in list(shards):
                for row in shards.pop(lang).transducers(ranges):
                    yield pa.RecordBatch.from_pylist([dict(zip(names, (lang, *row)))], schema)

        names = ["lang", "prefixes", "words", "one", "two", "three"]
        schema = pa.schema(list(zip(names, [pa.string(), pa.int64()] + [pa.binary()] * 4)))
        held = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                for piece in _slices(text.as_py() or b""):
                    shard = shards[lang]
                    before = len(shard.words)
                    shard.add(piece)
                    held += len(shard.words) - before
                    if held > WORDS_PER_SHARD:
                        yield from built()
                        held = 0
        yield from built()

    return docs.mapInArrow(run, TRANSDUCER)


def _summed(paths: list[np.ndarray], weights: list[np.ndarray]):
    """Distinct paths, their summed weights, and where each given path went."""
    paths, weights = np.concatenate(paths), np.concatenate(weights)
    order = np.argsort(paths, kind="stable")
    ordered = paths[order]
    starts = np.ones(len(paths), bool)
    starts[1:] = ordered[1:] != ordered[:-1]
    went = np.empty(len(paths), np.uint64)
    went[order] = np.cumsum(starts) - 1
    sums = np.add.reduceat(weights[order], np.flatnonzero(starts)) if len(paths) else weights
    return ordered[starts], sums.astype(np.int64), went


def united(transducers: DataFrame, min_count: int) -> DataFrame:
    """(lang, size, phrase, n): all phrases of one to three words that occur at least ``min_count`` times; rows of
    size 0 hold numbers of words, to be added up per language."""

    def run(table: pa.Table) -> pa.Table:
        numbers = defaultdict(count().__next__)
        one, n_one, two, n_two, above, third, n_three, base = [], [], [], [], [], [], [], 0
        for words, singles, pairs, triples in zip(*(table[c].to_pylist() for c in ("words", "one", "two", "three"))):
            own = np.fromiter(map(numbers.__getitem__, words.split(b"\n")), np.uint64)
            (a, n), (b, c, m), (up, d, k) = map(_unpacked, (singles, pairs, triples))
            one.append(own[a.astype(int)]), n_one.append(n)
            two.append(own[b.astype(int)] << _HALF | own[c.astype(int)]), n_two.append(m)
            above.append(up.astype(int) + base), third.append(own[d.astype(int)]), n_three.append(k)
            base += len(m)
        names = np.array([*numbers], object)
        one, n_one, _ = _summed(one, n_one)
        two, n_two, went = _summed(two, n_two)
        three, n_three, _ = _summed([went[u] << _HALF | d for u, d in zip(above, third)], n_three)
        sizes, phrases, counts = [0], [None], [int(n_one.sum())]
        pair_names = lambda p: names[p >> _HALF] + b" " + names[p & _LOW]
        often = [n >= min_count for n in (n_one, n_two, n_three)]
        three = three[often[2]]
        for size, found, n in (
            (1, names[one[often[0]]], n_one), (2, pair_names(two[often[1]]), n_two),
            (3, pair_names(two[three >> _HALF]) + b" " + names[three & _LOW], n_three),
        ):
            phrases += list(found)
            sizes += [size] * len(found)
            counts += n[often[size - 1]].tolist()
        lang = pa.array([table["lang"][0].as_py()] * len(sizes), pa.string())
        return pa.table([lang, pa.array(sizes, pa.int32()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
                        names=["lang", "size", "phrase", "n"])

    return transducers.groupBy("lang", "prefixes").applyInArrow(run, "lang string, size int, phrase string, n long")


def scored(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of phrases of two or more words: the cut into two parts that scores lowest."""
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    parts = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), cut)
    parts = parts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
    counts = lambda name, n: phrases.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    known = parts.join(counts("head", "l"), ["lang", "head"]).join(counts("tail", "r"), ["lang", "tail"])
    exact = "CAST({} AS DECIMAL(15, 0))".format
    score = F.expr(f"(CAST(1000000 AS DECIMAL(7, 0)) * {exact('a')} * {exact('a')}) DIV ({exact('l')} * {exact('r')})")
    lowest = known.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, min_count: int = 10, top: int = 2_000, percent: int = 50, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of two or three words per language whose words attract each other most.

    Returns (lang, rank, phrase, a, l, r, n, score): ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut
    that scores lowest, ``n`` all words of the language; the score is a^2 / (l r) in millionths, rounded down.  Words
    are separated by blanks and tabs, and no phrase goes over punctuation or the end of a line.  ASCII letters count in
    lower case.  A pair of words is left out if a phrase of three holds it in at least ``percent`` % of its
    occurrences.  Null texts count as empty, a null language as ``und``; repeated rows count each time.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    phrases = united(count_transducers(texts, chars // CHARS_PER_RANGE + 1), min_count).checkpoint()
    total = phrases.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    words = F.split("phrase", " ")
    inner = F.explode(F.array(F.slice(words, 1, 2), F.slice(words, 2, 2))).alias("inner")
    longer = phrases.where(F.col("size") == LONGEST).select("lang", inner, "n")
    longer = longer.groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("n").alias("within"))
    kept = scored(phrases).join(longer, ["lang", "phrase"], "left").where(F.col("within").isNull() | (F.col("within") * 100 < F.col("a") * percent))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
