"""Documents grouped by shared shingles, against comparing all pairs of made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from ridemart.llm import minhash

DOCS = "doc_id long, text string, component_id string, n string"


def plain_groups(rows, percent=85, size=3):
    """(number of shingles, smallest id reachable) of each row, by comparing every pair."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    label = list(range(len(rows)))
    find = lambda i: i if label[i] == i else find(label[i])
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = find(i), find(j)
                label[max(x, y)] = min(x, y)
    lowest = {}
    for i, (doc_id, _) in enumerate(rows):
        lowest[find(i)] = min(lowest.get(find(i), doc_id), doc_id)
    return [(len(s), lowest[find(i)]) for i, s in enumerate(sets)]


def compare(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)
    got = {r.doc_id: r for r in minhash.near_duplicates(docs).collect()}
    for (doc_id, _), (n, lowest) in zip(rows, plain_groups(rows)):
        assert (got[doc_id].n_shingles, got[doc_id].component_id, got[doc_id].kept) == (n, lowest, lowest == doc_id)


def edited(pick, words, changes):
    copy = list(words)
    for _ in range(changes):
        copy[pick.randrange(len(copy))] = f"new{pick.random()}"
    return " ".join(copy)


def test_groups_match_comparing_all_pairs(spark):
    pick = random.Random(5)
    texts = ["", None, " \t\n", "One", "one", "one two", "ONE\x0btwo", "one two three", "x\x1cy z", "É é", "a " * 5000]
    for _ in range(15):
        base = [f"w{pick.randrange(3000)}" for _ in range(pick.choice([12, 60, 400]))]
        texts += [edited(pick, base, pick.choice([0, 1, 3, 8, 20])) for _ in range(pick.randint(1, 9))]
    pick.shuffle(texts)
    compare(spark, [(3 * i - 40, t) for i, t in enumerate(texts)])


def test_large_buckets_are_split_and_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(minhash, "COMPARED_PER_PART", 7)
    monkeypatch.setattr(minhash, "BROADCAST_ROWS", 100)
    pick = random.Random(6)
    shared = [f"s{i}" for i in range(90)]  # a passage that all of these texts hold
    texts = []
    for _ in range(60):
        own = shared + [f"w{pick.randrange(10**6)}" for _ in range(30)]
        texts += [edited(pick, own, pick.choice([0, 1, 2, 3])) for _ in range(pick.choice([1, 1, 4]))]
    compare(spark, list(enumerate(texts)))


def test_comparisons_grow_with_the_texts_not_with_their_pairs(spark, monkeypatch):
    compared, compare_sets = [], minhash.compare

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return compare_sets(pairs, *rest)

    monkeypatch.setattr(minhash, "compare", counted)
    pick = random.Random(8)
    shared = [f"s{i}" for i in range(200)]  # near copies of one text, some linked only through others, some with none
    texts = [edited(pick, shared, pick.choice([1, 2, 4, 6, 9])) for _ in range(150)]
    compare(spark, list(enumerate(texts)))
    assert sum(compared) < 10 * len(texts)  # there are 11,175 pairs


def test_odd_rows_have_a_defined_result(spark):
    rows = [(None, "a b c d"), (None, None), (1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (3, "p q r s"), (3, "a b c d")]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in rows], DOCS)
    got = minhash.near_duplicates(docs)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(None, 2, None, True), (None, 0, None, True), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 2, 3, True), (3, 2, 1, False)], key=str)
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_signatures_estimate_likeness():
    pick = random.Random(7)
    for share in (0.3, 0.85):
        seen = []
        for _ in range(40):
            words = [pick.randbytes(6).hex().encode() for _ in range(400)]
            both = int(400 * share)
            cut = (400 - both) // 2 + both
            sets = [minhash.shingle_set(b" ".join(w), 1, minhash._WordHashes()) for w in (words[:cut], words[:both] + words[cut:])]
            a, b = map(minhash.signature, sets)
            seen.append((a == b).mean())
        assert sum(seen) / 40 == pytest.approx(share, abs=0.02)
