"""Collocations against plain counting, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ridemart.llm import collocations


def plain(rows, min_count=10, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: n for p, n in f.items() if len(p) > 1 and n >= min_count}
        kept = []
        for p, a in candidates.items():
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if not any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * n >= 50 * a for q, n in candidates.items()):
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(found)


def test_collocations_match_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(collocations, "CHARS_PER_RANGE", 9_000)
    monkeypatch.setattr(collocations, "WORDS_PER_SHARD", 700)
    monkeypatch.setattr(collocations, "SLICE", 150)
    pick = random.Random(1)
    words = ["New", "york", "city", "é", "日本", "of", "the", "The", "a", "x\x1cy", "\x00", " ", "it's"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", " ! ", "\x0b"]
    rows = [(pick.choice(["en", "en", "de", None, "und"]), "".join(pick.choice(words) + pick.choice(gaps) for _ in range(pick.choice([0, 3, 40, 400])))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("xx", "once"), ("en", "b " * 900), ("en", ".,\n\n")] + [("en", "san francisco bay")] * 12
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n long").repartition(5)
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == plain(rows)
    assert sorted(map(tuple, collocations.collocations(docs, top=7).collect())) == plain(rows, top=7)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 3_000_000_000_017, 4_000_000_000_037, 5_000_000_000_011
    rows = [("en", 1, "x", l), ("en", 1, "y", r), ("en", 2, "x y", a)]
    got = collocations.scored(spark.createDataFrame(rows, "lang string, size int, phrase string, n long")).first()
    assert tuple(got) == ("en", "x y", a, l, r, 10**6 * a * a // (l * r))


@pytest.mark.parametrize("highest", [0, 255, 256, 70_000, 1 << 40])
def test_packed_columns_come_back(highest):
    columns = [[0, highest], [], [highest]]
    arrays = [collocations.np.array(c, "u8") for c in columns]
    assert [c.tolist() for c in collocations._unpacked(collocations._packed(arrays))] == columns
