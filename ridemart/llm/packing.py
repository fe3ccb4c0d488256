"""Packing token sequences: whole documents fill fixed-length training sequences with little room left.

Documents become token ids, end with one closing id, and are cut only if they are longer than a sequence.
The pieces are dealt to partitions of bounded size, and each partition packs its own by best-fit decreasing.
How good that is, is certified: a dual-feasible function maps lengths so that no packing whatever can need
fewer sequences than the mapped lengths add up to.  Where a partition needs more than its bound, the pieces
of its sequences with room left are exchanged with those of other such partitions and packed again.

Only a few numbers per piece are shuffled, never texts or tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.llm.session import ensure_checkpoint_dir

SEQUENCE_TOKENS = 2048
CLOSING_ID = 0
PIECES_PER_PART = 50_000
EXCHANGES = 3
# Distinct words each task remembers the tokens of; beyond that it starts afresh.
WORDS_HELD = 1_000_000
# What the vocabulary's splitting rule takes as one part of a word.
WORD_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Byte-level vocabularies write the bytes without a printable character of their own as those from 256 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [b for b in range(256) if b not in _SHOWN]
BYTES = {chr(b): b for b in _SHOWN} | {chr(256 + i): b for i, b in enumerate(_HIDDEN)}
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokens(dict):
    """Token ids of words as little-endian bytes, looked up as in a dict.

    Made for byte-pair vocabularies with word ends, in which a space is a border that no token crosses. New
    words are encoded many at a time.  Printable Latin words, nearly all there are, go through a faster
    byte-pair encoder given the same vocabulary, in which byte 1 stands for the end of a word; all others go
    through the tokenizer itself, and so do all words if the two disagree on the first ones.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        ranks = {}
        for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
            if all(c in BYTES for c in token):
                ranks[bytes(BYTES[c] for c in token.removesuffix("</w>")) + b"\1" * token.endswith("</w>")] = rank
        self.space = ranks.get(b" ")
        self.fast = len(ranks) > 256 and all(bytes([b]) in ranks for b in range(256))
        if self.fast:
            self.pairs = tiktoken.Encoding("words", pat_str=" |[^\1 ]+\1", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = found = np.array(ids, "<u4").tobytes()
        return found

    def _encoded(self, words: list[str]) -> list[bytes]:
        marked = WORD_PARTS.sub("\\g<0>\1", " ".join(words).lower())
        ids = self.pairs.encode_to_numpy(marked).astype("<u4")
        cuts = np.flatnonzero(ids == self.space)
        return [ids[a:b].tobytes() for a, b in zip(np.r_[0, cuts + 1], np.r_[cuts, len(ids)])]

    def learn(self, words: set[str]) -> None:
        """Encode those of ``words`` that are not known yet."""
        first = len(self) == 1
        new = [w for w in words if w not in self]
        if len(self) + len(new) > WORDS_HELD:
            self.clear()
            self[""] = b""
            new = list(words)
        if not self.fast:
            return
        plain = [w for w in new if w and w.isprintable() and (w.isascii() or max(w) <= "ÿ") and "<|" not in w]
        if first:
            self.fast = all(x == self[w] for w, x in zip(plain[:500], self._encoded(plain[:500])))
        for lo in range(0, len(plain) * self.fast, 4096):
            part = plain[lo:lo + 4096]
            self.update(zip(part, self._encoded(part), strict=True))


def tokenised(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) for every piece of every document (doc_id, text).

    ``tokenizer`` is the path of a tokenizer file that every executor can read.  Null texts count as empty;
    an empty document is one piece that holds the closing id alone.  ``with_ids`` adds the token ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordTokens(tokenizer)
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                texts = [(t or "").replace("\n", " ").split(" ") for t in part.column(1).to_pylist()]
                known.learn(set().union(*texts))
                rows = []
                for doc_id, words in zip(part.column(0).to_pylist(), texts):
                    ids = b"".join(map(known.__getitem__, words)) + CLOSING_ID.to_bytes(4, "little")
                    for n, at in enumerate(range(0, len(ids), 4 * size)):
                        cut = ids[at:at + 4 * size]
                        row = (doc_id, n, at // 4, len(cut) // 4, zlib.crc32(cut))
                        rows.append((*row, np.frombuffer(cut, "<u4").astype("<i4")) if with_ids else row)
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:len(columns)])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, PIECES + (", ids array<int>" if with_ids else ""))


def fewest_sequences(lengths: np.ndarray, counts: np.ndarray, size: int = SEQUENCE_TOKENS) -> int:
    """A number of sequences no packing can go below, from how many pieces have each length.

    The best of two families of dual-feasible functions: one ignores pieces shorter than a limit and counts
    those that leave less than the limit as full, the other rounds to fractions of a sequence.
    """
    if not len(lengths):
        return 0
    best = -(-int((lengths * counts).sum()) // size)
    many = np.bincount(lengths, weights=counts, minlength=size + 1).astype(np.int64)
    tokens = np.r_[0, np.cumsum(many * np.arange(size + 1))]
    pieces = np.r_[0, np.cumsum(many)]
    limit = np.arange(1, size // 2 + 1)
    whole = pieces[-1] - pieces[size - limit + 1]
    between = tokens[size - limit + 1] - tokens[limit]
    best = max(best, int((whole + -(-between // size)).max()))
    for k in range(1, 21):
        scaled = (k + 1) * lengths
        exact = scaled % size == 0
        share = np.where(exact, k * lengths, (scaled // size) * size)  # in units of 1 / (k * size)
        best = max(best, -(-int((share * counts).sum()) // (k * size)))
    return best


def best_fit(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the sequence and offset of each piece, and the room left in each sequence."""
    at, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    some = 0  # bit r is set while a sequence with room r is open
    order = np.argsort(-lengths, kind="stable")
    for i, n in zip(order.tolist(), lengths[order].tolist()):
        fits = some >> n
        if fits:
            r = n + (fits & -fits).bit_length() - 1
            k = by_room[r].pop()
            if not by_room[r]:
                some ^= 1 << r
        else:
            r, k = size, len(room)
            room.append(size)
        at[i], offset[i] = k, size - r
        room[k] = r = r - n
        if r:
            by_room[r].append(k)
            some |= 1 << r
    return at, offset, np.array(room, np.int64)


def _packed(pieces: DataFrame, parts: int, turn: int, size: int) -> DataFrame:
    """Pack ``pieces`` in ``parts`` partitions, dealt anew in every ``turn``.  ``again`` marks the pieces to
    exchange: of a partition above its bound, all sequences with room left; of others, the emptiest one."""

    def run(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        at, offset, room = best_fit(lengths, size)
        above = len(room) > fewest_sequences(*np.unique(lengths, return_counts=True), size)
        again = (room > 0) if above else (np.arange(len(room)) == room.argmax()) & (room > 0)
        part = table.column("part")[0].as_py()
        new = {"sequence_id": (((turn << 32) + part) << 24) + at, "offset": offset, "again": again[at]}
        for name, values in new.items():
            table = table.append_column(name, pa.array(values))
        return table.drop_columns(["part"])

    dealt = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(turn)), F.lit(parts)).cast("long")
    rows = pieces.select(PIECES_COLUMNS).withColumn("part", dealt)
    return rows.groupBy("part").applyInArrow(run, PIECES + ", sequence_id long, offset long, again boolean")


PIECES_COLUMNS = [c.split()[0] for c in PIECES.split(", ")]


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, pieces_per_part: int = PIECES_PER_PART) -> DataFrame:
    """Place pieces (doc_id, piece, start, length, ids_crc32) in sequences of at most ``size`` tokens.

    Returns the pieces with ``sequence_id`` and ``offset``; the pieces of a sequence lie in it without gaps
    from offset 0 on.  Repeated rows are packed as often as they occur.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint(eager=True)
    lengths = pieces.groupBy("length").count().toArrow()  # a row for each length, so `size` at most
    n = int(np.sum(lengths.column("count").to_numpy()))
    least = fewest_sequences(lengths.column("length").to_numpy(), lengths.column("count").to_numpy(), size)
    placed, used = None, None
    rest, settled = pieces, None
    for turn in range(EXCHANGES + 1):
        new = _packed(rest, max(1, -(-n // pieces_per_part)), turn, size).checkpoint(eager=True)
        every = new if settled is None else settled.union(new)
        count = every.select("sequence_id").distinct().count()
        if used is not None and count >= used:
            break
        placed, used = every, count
        if used <= least:
            break
        settled, rest = every.where("NOT again"), every.where("again")
        n = rest.count()
    return placed.drop("again")


def sequences(docs: DataFrame, placed: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """(sequence_id, ids): the token ids of every packed sequence, for documents with unique ids."""
    ids = tokenised(docs, tokenizer, size, with_ids=True).select("doc_id", "piece", "ids")
    both = placed.select("doc_id", "piece", "sequence_id", "offset").join(ids, ["doc_id", "piece"])
    return both.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("__parts")).select(
        "sequence_id", F.flatten("__parts.ids").alias("ids")
    )
