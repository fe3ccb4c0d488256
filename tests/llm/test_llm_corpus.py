"""Near-duplicates, search, url verdicts, tool calls, mixing and packing on rows made up for the tests."""

import json
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ridemart.llm import curriculum, packing, simhash, tool_calls, topk, url_filter

DOCS = "doc_id long, text string, source string, fp string"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(fps):
    """The smallest id reachable over links of three bits, by comparing every pair."""
    label = list(range(len(fps)))
    find = lambda i: i if label[i] == i else find(label[i])
    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= 3:
                a, b = find(i), find(j)
                label[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(fps))]


def test_near_duplicates_match_comparing_all_pairs(spark):
    pick = random.Random(2)
    word = lambda: "".join(pick.choices("abcdefgh", k=4))
    texts = ["", None, "Two words", "two WORDS", "x\x1cy", "É é"]
    for _ in range(12):
        base = [word() for _ in range(400)]
        for _ in range(pick.randint(1, 9)):
            copy = list(base)
            copy[pick.randrange(400)] = word()
            texts.append(pick.choice([" ", "\n"]).join(copy))
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    fps = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{f:016x}" for f in fps]
    assert [got[i].component_id for i in range(len(texts))] == components(fps)
    kept = {r.doc_id for r in simhash.keep_one_of_each(docs).collect()}
    assert kept == {i for i, c in enumerate(components(fps)) if i == c}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_dense_clusters_link_like_all_pairs(spark):
    pick = random.Random(8)
    fps = {pick.getrandbits(64) for _ in range(5)}
    for center in list(fps):
        bits = pick.sample(range(64), 14)
        for _ in range(80):
            fps.add(center ^ sum(1 << b for b in bits if pick.random() < 0.4))
    fps = sorted(fps)
    signed = [f - (1 << 64) if f >> 63 else f for f in fps]
    links = simhash.near_links(spark.createDataFrame([(f,) for f in signed], "fp long")).collect()
    at = {f: i for i, f in enumerate(signed)}
    label = list(range(len(fps)))
    find = lambda i: i if label[i] == i else find(label[i])
    for r in links:
        a, b = find(at[r.src]), find(at[r.dst])
        label[max(a, b)] = min(a, b)
    assert [find(i) for i in range(len(fps))] == components(fps)


def test_top_k_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES_PER_BLOCK", 60)
    monkeypatch.setattr(topk, "QUERIES_PER_BLOCK", 3)
    rng = np.random.default_rng(1)
    vectors = {i: np.round(rng.normal(0, 1, 12), 1) for i in range(0, 1500, 5)}
    vectors |= {7: vectors[100], 8: vectors[100], 1600: np.ones(3), 1601: np.ones(3)}
    rows = [(i, v.tolist(), 0) for i, v in vectors.items()] * 2 + [(1, None, 0), (2, [None] * 12, 0), (300, [float("nan")] * 12, 0), (400, [], 0)]
    table = topk.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int"))
    got = defaultdict(list)
    for r in topk.top_k(table.where("id % 100 = 0"), table).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = {i: np.floor(v * 1024).astype(int) for i, v in vectors.items()}
    for q in [i for i in whole if i % 100 == 0 and i not in (300, 400)]:
        all_products = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        assert got[q] == [(i, -s) for s, i in all_products[:10]]


def test_url_parts_and_rules(spark):
    urls = ["HTTP://A.Example.NET/en/x?q=/#f", "no url", None, "x://h", "x://h?a/b", "x://shop.net", "x://shop.net/", "x://Ä.Org/fr/"]
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow")]
    host, path = url_filter.host_of(F.col("u")), url_filter.path_of(F.col("u"))
    got = spark.createDataFrame([(u,) for u in urls], "u string").select(host, path, url_filter.longest_rule(host, path, rules)["rule"]).collect()
    assert [tuple(r) for r in got] == [
        ("a.example.net", "/en/x", "example.net/en/"), ("", "", None), ("", "", None), ("h", "", None), ("h", "", None),
        ("shop.net", "", None), ("shop.net", "/", "net/"), ("Ä.org", "/fr/", "org/fr/"),
    ]


def test_trust_spreads_like_the_matrix_says(spark):
    pick = random.Random(3)
    names = [f"h{i}" for i in range(12)]
    links = [(a, b) for a in names for b in pick.choices(names, k=3) if a != b]
    seeds = spark.createDataFrame([("h0", 3.0, 0.0), ("h1", 1.0, 1.0)], "host string, trust double, distrust double")
    got = {r.host: r for r in url_filter.spread(spark.createDataFrame(links, "src string, dst string"), seeds, tolerance=1e-5).collect()}
    for kind, start, pairs in (("trust", [0.75, 0.25], links), ("distrust", [0.0, 1.0], [(b, a) for a, b in links])):
        m = np.zeros((12, 12))
        for a, b in pairs:
            m[names.index(b), names.index(a)] += 1
        m /= np.maximum(m.sum(0), 1)
        x = np.linalg.solve(np.eye(12) - 0.7 * m, 0.3 * np.array([*start, *[0.0] * 10]))
        assert [getattr(got[n], kind) if n in got else 0.0 for n in names] == pytest.approx(list(x), abs=1e-4)


def test_hosts_near_blocked_ones_are_blocked(spark):
    urls = ["x://good.org/fr/", "x://friend.com/", "x://bad.net/", "x://fan.com/", "x://alone.com/", None]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, host string")
    links = spark.createDataFrame([("good.org", "friend.com"), ("fan.com", "bad.net")], "src string, dst string")
    rules = [("net", "/", "block"), ("org", "/fr/", "allow")]
    got = {r.page_id: r.verdict for r in url_filter.judge(pages, links, rules).collect()}
    assert got == {0: "allow", 1: "allow", 2: "block", 3: "block", 4: "allow", 5: "allow"}
    assert url_filter.judge(pages.limit(0), links.limit(0), rules).count() == 0


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}") for i in range(40)], "src string, dst string")
    got = url_filter.spread(links, spark.createDataFrame([("h40", 0.0, 1.0)], "host string, trust double, distrust double"))
    assert {r.host for r in got.collect() if r.distrust > r.trust} == {f"h{i}" for i in range(41)}


def test_odd_arguments_and_repeated_identifiers(spark):
    # made-up calls; two conversations number theirs alike
    odd = ['{"x": "\\ud83d"}', "[" * 100_000, '{"x":' * 600 + "1" + "}" * 600, '{"x": NaN}']
    turns = spark.createDataFrame([(c, 0, "assistant", "t") for c in range(len(odd) + 2)], "conv_id long, turn long, role string, text string")
    calls = [(c, 0, "call_0", "f", a) for c, a in enumerate([*odd, '{"x":1}', '{"x":2}'])]
    results = [(c, "call_0", str(c)) for c, *_ in calls]
    got = {r.conv_id: r for r in tool_calls.link(
        turns, spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, result string"), {"f": {"type": "object", "properties": {"x": {}}}},
    ).collect()}
    assert all(len(got[c].problems) == 1 for c in (0, 1, 3)) and got[4].problems == got[5].problems == []
    for c, x in ((4, 1), (5, 2)):
        messages = json.loads(f"[{got[c].messages}]")
        assert messages[0]["tool_calls"][0]["arguments"] == {"x": x} and messages[1]["content"] == str(c)


def test_tool_calls_are_linked_ordered_and_checked(spark):
    schema = {"add": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}, "additionalProperties": False}}
    turns = [(1, 0, "user", "hi", 1), (1, 1, "assistant", None, 1), (2, 1, "assistant", "é", 1), (None, None, None, None, 1), (3, 0, "assistant", "o", 1)]
    calls = [(1, 1, "a", "add", '{"x": {"$ref": "b"}}'), (1, 1, "b", "add", '{ "x":1 }'), (1, 1, "b", "add", '{ "x":1 }'), (2, 1, "c", "add", '{"x": true, "y": 1}'),
             (2, 1, "d", "sub", "{"), (1, 1, None, "add", "{}"), (3, 0, "e", "add", '{"x": {"$ref": "f"}}'), (3, 0, "f", "add", '{"x": {"$ref": "e"}}')]
    results = [("a", "3"), ("b", "2"), ("b", "2"), (None, "x"), ("e", "1"), ("f", "1")]
    got = {r.conv_id: r for r in tool_calls.link(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, calls int"),
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string"),
        spark.createDataFrame(results, "call_id string, result string"), schema,
    ).where("turn IS NULL OR turn > 0 OR conv_id = 3").collect()}
    messages = json.loads(f"[{got[1].messages}]")
    assert [c["id"] for c in messages[0]["tool_calls"]] == ["b", "a"] and [m["content"] for m in messages[1:]] == ["2", "3"]
    assert got[1].problems == [] and got[1].n_calls == 2
    assert got[2].problems == ["c: $.x: not integer", "c: $.y: unknown", "c: no result", "d: arguments are not JSON"]
    assert got[3].problems == ["calls need each other in a circle"]
    assert got[None].messages == '{"content":null,"role":null}'


def level_by_steps(sizes, weights, total, repeats=2):
    """Targets by resharing the excess until none is above its limit."""
    target, full = {}, set()
    while True:
        rest = total - sum(repeats * sizes[s] for s in full)
        w = sum(weights[s] for s in sizes if s not in full)
        target = {s: repeats * sizes[s] if s in full else rest * weights[s] / w for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > repeats * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(curriculum, "DOCS_PER_BUCKET", 40)
    pick = random.Random(4)
    rows = [(i, "w " * pick.randint(0, 60), pick.choices(["a", "b", "é", None], [6, 2, 1, 1])[0], "x") for i in range(2000)]
    rows += [(5000, None, "z", None), (5001, "", "b", None)]
    got = curriculum.mix(spark.createDataFrame(rows, DOCS)).toPandas()
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    expected = level_by_steps({s: n for s, n in sizes.items() if n}, weights, 1.5 * sum(sizes.values())) | {"z": 0}
    assert len(got) == len(rows) and (got["taken"] <= 2 * got["size"]).all()
    for source, part in got.groupby(got.source.where(got.source.notna(), None), dropna=False):
        source = source if isinstance(source, str) else None
        assert part.target.iloc[0] == pytest.approx(expected[source]) and part.source_size.iloc[0] == sizes[source]
        assert part.taken.sum() == pytest.approx(expected[source], rel=0.01, abs=60)


def test_mix_takes_long_and_short_documents_alike(spark):
    pick = random.Random(7)
    rows = [(i, "w " * pick.choice([10, 200]), "abc"[i % 3], "x") for i in range(1500)]
    got = curriculum.mix(spark.createDataFrame(rows, DOCS), total=0.5).where("source = 'c'").toPandas()
    share = (got.copies > 0).groupby(got["size"]).mean()
    expected = got.target.iloc[0] / got.source_size.iloc[0]
    assert expected < 0.5 and list(share) == pytest.approx([expected] * 2, abs=0.07)
    assert got.taken.sum() == pytest.approx(expected * got["size"].sum(), abs=6)
    first = got[got.copies > 0].assign(at=lambda d: d.positions.str[0]).sort_values("at").head(60)
    assert 0.25 < (first["size"] == 10).mean() < 0.75


def test_time_of_inverts_the_area(spark):
    for weights in ([7.0, 5.0, 3.0], [0.25, 0.75, 2.25], [2.0, 2.0], [0.0, 1.0, 0.0]):
        w = F.lit(weights)
        got = spark.range(101).select(curriculum.time_of(F.col("id") / 100 * curriculum.area(w), w).alias("t")).toPandas().t.values
        knots = np.linspace(0, 1, len(weights))
        fine = np.linspace(0, 1, 20_001)
        speed = np.interp(fine, knots, weights)
        area = np.r_[0, np.cumsum((speed[1:] + speed[:-1]) / 2)]
        assert np.interp(got, fine, area / area[-1]) == pytest.approx(np.arange(101) / 100, abs=1e-4)


def test_training_order_repeats_documents_as_taken(spark):
    docs = spark.createDataFrame([(i, "a b c", "s" if i % 9 else "t", str(i)) for i in range(300)], DOCS)
    mixed = curriculum.mix(docs).cache()
    rows = curriculum.in_training_order(docs, mixed)
    assert rows.columns == docs.columns and rows.count() == mixed.agg(F.sum("copies")).first()[0]


def test_packing_is_gapless_and_tight(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pick = random.Random(6)
    words = ["hello", "World's", "x1,", "naïve...", "日本語", "<|endoftext|>", "ǅ", "a\tb", "\x01", "can't", "ΟΔΟΣ"]
    rows = [(i, " ".join(pick.choices(words, k=pick.choice([3, 30, 200, 1500]))), None, None) for i in range(120)] + [(500, None, None, None), (501, "", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = packing.pack(packing.tokenised(docs, path), pieces_per_part=60).toPandas()
    tokenizer = packing.WordTokens(path).tokenizer
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        parts = got[got.doc_id == doc_id].sort_values("piece")
        assert list(parts.start) == list(range(0, len(ids), 2048)) and parts.length.sum() == len(ids)
        assert list(parts.ids_crc32) == [zlib.crc32(ids[a:a + 2048].tobytes()) for a in parts.start]
    for _, part in got.sort_values("offset").groupby("sequence_id"):
        assert list(part.offset) == [0, *np.cumsum(part.length)[:-1]] and part.length.sum() <= 2048
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 2048) + 2
    whole = packing.sequences(docs, packing.pack(packing.tokenised(docs, path)), path)
    assert whole.agg(F.sum(F.size("ids"))).first()[0] == got.length.sum()
    assert packing.pack(packing.tokenised(docs.limit(0), path)).count() == 0


def test_lower_bounds_hold():
    pick = random.Random(9)
    for _ in range(200):
        lengths = np.array([pick.randint(1, 12) for _ in range(pick.randint(1, 7))])
        packed = len(packing.best_fit(lengths, 12)[2])
        bound = packing.fewest_sequences(*np.unique(lengths, return_counts=True), 12)

        def fits(n, left=tuple(sorted(lengths.tolist(), reverse=True)), room=None):
            room = room or [12] * n
            return not left or any(room[i] >= left[0] and fits(n, left[1:], [*room[:i], room[i] - left[0], *room[i + 1:]]) for i in range(n))

        best = next(n for n in range(1, 9) if fits(n))
        assert bound <= best <= packed
    assert packing.fewest_sequences(np.array([7]), np.array([3]), 12) == 3
