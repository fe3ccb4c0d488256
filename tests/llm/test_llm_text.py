"""Page extraction, quality, pseudonyms and version sketches. All texts and personal data are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridemart.llm import html_text, pseudonyms, quality, versions
from ridemart.llm.html_samples import Maker

DOCS = "doc_id long, text string, source string, score string"


def test_held_out_pages_are_labelled_well():
    maker, model, right, total = Maker(4242), html_text.trained(), 0, 0
    for _ in range(150):
        html, labelled = maker.page()
        found, known = html_text.read(html)
        truth = {" ".join(text.split()): label for text, label in labelled}
        right += sum(a == truth.get(b.text, 0) for a, b in zip(model.decode(known), found))
        total += len(found)
    assert right / total > 0.95


def test_viterbi_finds_the_best_labels():
    pick = random.Random(3)
    for _ in range(50):
        names = [f"f{i}" for i in range(6)]
        model = html_text.Field({n: pick.uniform(-2, 2) for n in names}, [pick.uniform(-1, 1) for _ in range(4)])
        found = [pick.sample(names, 2) for _ in range(6)]

        def score(labels):
            s = sum(x for x, y in zip(model.scores(found), labels) if y)
            return s + sum(model.pairs[2 * a + b] for a, b in zip(labels, labels[1:]))

        best = max(score([n >> i & 1 for i in range(6)]) for n in range(64))
        assert score(model.decode(found)) == pytest.approx(best)


def test_extract_reads_odd_pages(spark):
    page = """<body><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>One,&nbsp; two\n three.<script>x="<p>"</script>
        <p>Four <b>five</b> 1 < 2.<div class="comments"><p>Nice one, thanks!</p></div></article><footer>&copy; me"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<"), (5, "u", "<article><p>" + "word, " * 50_000 + "end.</p></article>"), (1, "u", page)]
    got = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("x"))).collect()
    assert got[0].text == "A & B\nOne, two three.\nFour five 1 < 2." == got[5].text
    assert [r.text for r in got[1:3]] == ["", ""]
    assert got[4].n_chars == 6 * 50_000 + 4
    assert html_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("tag, read", [
    ("<svg/>", ""), ("<svg class='a' />", ""), ("<math/>", ""), ("<object data='x'>", ""), ("<noscript>", ""), ("<select>", ""),
    ("<svg><svg><text>no</text></svg>no</svg>", ""), ("<noscript>no</noscript>", ""), ("<script>'<svg>'</script>", ""),
    ("<math><mi>x</mi><mspace/><mo>=</mo><mn>2</mn></math>", "x=2"), ("<object>a film</object>", "a film"),
])
def test_text_after_and_in_odd_tags_is_read(tag, read):
    page = f"<article><p>One {tag} two.</p><p>Three.</p><svg><text>no</text></svg><noscript>no</noscript><p>Four.</p></article>"
    assert [b.text for b in html_text.blocks(page)] == [" ".join(f"One {read} two.".split()), "Three.", "Four."]


def test_tags_end_where_browsers_end_them():
    page = """<article><p class="x"">One</p><p title=it's>super<wbr>cali<img src="a>b">fragil</p><p data-x='a"b>c'>a<br>b 1<2</p></article>"""
    assert [b.text for b in html_text.blocks(page)] == ["One", "supercalifragil", "a b 1<2"]


def test_quality_learns_from_good_and_unlabelled_texts():
    rng = np.random.default_rng(0)
    good = rng.normal(1, 1, (4000, 5))
    mixed = np.concatenate([rng.normal(1, 1, (2100, 5)), rng.normal(-1, 1, (900, 5))])
    model = quality.fit(good, mixed, 0.7)
    assert (model.scores(rng.normal(1, 1, (2000, 5))) > 0.5).mean() > 0.93
    assert (model.scores(rng.normal(-1, 1, (2000, 5))) < 0.5).mean() > 0.85


def test_quality_scores_hold_out_a_fifth(spark):
    pick = random.Random(5)
    plain = lambda: " ".join("".join(pick.choices("abcdefg", k=5)) for _ in range(40)) + "."
    texts = [plain() if i % 4 else plain().upper().replace(" ", "!! ") for i in range(1200)]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)] + [(None, None, None, None), (9999, "", None, None)], DOCS)
    labels = spark.range(1000).selectExpr("id AS doc_id", "int(id % 4 > 0) AS quality", "0 AS toxic")
    got = quality.quality_scores(docs, labels, sample_rows=700).collect()
    assert len(got) == 1202
    tested = [r for r in got if r.held_out and r.doc_id < 1200]
    assert 150 < len(tested) < 330
    assert np.mean([(r.doc_id % 4 > 0) == r.predicted for r in tested]) > 0.95
    kept = {r.doc_id for r in quality.keep_good(docs, labels).select("doc_id").collect()}
    assert len(kept & set(range(1200))) > 850
    none = quality.quality_scores(docs.limit(0), labels).collect()
    assert none == [] and {r.score for r in quality.quality_scores(docs, labels.limit(0)).collect()} == {0.5}


TEXTS = [
    "call +1 (337) 555-7349 or +49 30 1234567, mail ann.7@mail4.example.com",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, no. 1232810148878564",
    "host 7.88.85.226, version 2.0.1, born 1970-02-28 or 31.12.1999 or 30/04/1988, not 1999-02-30",
    'token = "9f3ac1b27de84410aa37" and id 123-45-6789', "nothing here", "", None,
]


def test_pseudonyms_keep_format_links_and_come_back(spark):
    docs = spark.createDataFrame([(i, t, "s", None) for i, t in enumerate([*TEXTS, TEXTS[0]])], DOCS)
    hidden = pseudonyms.pseudonymise(docs, "secret", count_col="n")
    got = hidden.collect()
    assert [r.n for r in got] == [3, 1, 4, 2, 0, 0, 0, 3] and got[7].text == got[0].text
    for row, text in zip(got[:4], TEXTS):
        assert row.text != text
        shape = lambda t: "".join("9" if c.isdigit() else "a" if c.isalpha() else c for c in t)
        if "host" not in text:
            assert shape(row.text) == shape(text)
    assert "4111-1111-1111-1112, no. 1232810148878564" in got[1].text and "version 2.0.1" in got[2].text
    back = pseudonyms.pseudonymise(hidden, "secret", reveal=True).collect()
    assert [r.text for r in back] == [r.text for r in docs.collect()]
    assert pseudonyms.pseudonymise(docs, "other").first().text != got[0].text


def test_cards_are_found_between_other_digits(spark):
    # made-up lines around a well-known test number
    lines = ["4111 1111 1111 1111 12/27", "4111 1111 1111 1111 123", "2 4111111111111111", "Ann,4111111111111111,05/27", "no.4111111111111111-x",
             "4111 1111 1111 1111 5500 0000 0000 0004", "7 4111111111111111 1970-02-28", "1 " * 20_000 + "4111111111111111"]
    docs = spark.createDataFrame([(i, t, "s", None) for i, t in enumerate(lines)], DOCS)
    got = pseudonyms.pseudonymise(docs, "secret", count_col="n").collect()
    assert [r.n for r in got] == [1, 1, 1, 1, 1, 2, 2, 1]
    card = got[2].text[2:]
    assert card != lines[2][2:] and got[3].text == f"Ann,{card},05/27" and got[4].text == f"no.{card}-x"
    assert got[0].text.replace(" ", "") == f"{card}12/27" and got[1].text.replace(" ", "") == f"{card}123"


def test_dates_and_credentials_are_hidden_in_every_text(spark):
    # made-up dates and passwords
    lines = ["1985-07-03", "at 1985-07-03T10:00:00Z", "3.7.1985", "3/7/1985", "03.07.1985", "1985-07-03x", "password: correcthorsebatterystaple",
             "7 password: correcthorsebatterystaple"]
    docs = spark.createDataFrame([(i, t, "s", None) for i, t in enumerate(lines)], DOCS)
    hidden = pseudonyms.pseudonymise(docs, "secret", count_col="n")
    got = hidden.collect()
    assert [r.n for r in got] == [1, 1, 1, 1, 1, 0, 1, 1]
    year, month, day = got[0].text.split("-")
    assert got[0].text != lines[0] and got[1].text == f"at {got[0].text}T10:00:00Z" and got[4].text == f"{day}.{month}.{year}"
    assert got[2].text == f"{int(day)}.{int(month)}.{year}" and got[3].text == f"{int(day)}/{int(month)}/{year}"
    assert got[7].text == f"7 {got[6].text}" and "correct" not in got[6].text
    back = [r.text for r in pseudonyms.pseudonymise(hidden, "secret", reveal=True).collect()]
    assert [t.replace("03.07", "3.7").replace("03/07", "3/7") for t in back] == [t.replace("03.07", "3.7") for t in lines]


def test_addresses_of_any_length_and_script_are_hidden(spark):
    # made-up addresses and numbers
    names = ["Иван.Петров", "łśę", "Νίκος", "שלום", "山田", "김", "たろう", "a"]
    lines = [f"{n}@example.com" for n in names] + ["a@b" + ".cc" * 40_000]
    docs = spark.createDataFrame([(i, t, "s", None) for i, t in enumerate(lines)], DOCS)
    hidden = pseudonyms.pseudonymise(docs, "secret", count_col="n").cache()
    got = [r.text for r in hidden.collect()]
    for old, new in zip(lines, got):
        name, _, host = new.partition("@")
        assert host == old.partition("@")[2] and all(c.isalpha() or c == "." for c in name)
    assert sum(a == b for a, b in zip(lines, got)) <= 2  # one letter can be its own pseudonym
    assert [r.text for r in pseudonyms.pseudonymise(hidden, "secret", reveal=True).collect()] == lines
    assert all(chr(c).isalnum() for first, size in pseudonyms.RANGES for c in range(ord(first), ord(first) + size))


def test_every_social_security_number_comes_back(spark):
    numbers = spark.range(1500).select(F.format_string("%03d-%02d-%04d", 1 + F.col("id") % 600, 1 + F.col("id") % 99, 1 + F.col("id") * 5).alias("text"))
    hidden = pseudonyms.pseudonymise(numbers, "secret").cache()
    assert hidden.where(~F.col("text").rlike(pseudonyms.SOCIAL)).count() == 0
    assert sorted(r.text for r in pseudonyms.pseudonymise(hidden, "secret", reveal=True).collect()) == sorted(r.text for r in numbers.collect())


def test_permutations_are_one_to_one(spark):
    rows = spark.range(1000).select(
        pseudonyms.permute_number(F.col("id"), 25, 40, "k").alias("a"),
        pseudonyms.permute_text(F.lpad(F.col("id").cast("string"), 3, "0"), "k").alias("b"),
    ).toPandas()
    assert sorted(rows.a) == list(range(1000)) and rows.b.nunique() == 1000 and set(rows.b.str.len()) == {3}


def test_sketches_recover_every_difference(spark):
    pick, rows = random.Random(1), []
    for i in range(60):
        a = [pick.getrandbits(63) - 2**62 for _ in range(pick.choice([0, 1, 3, 10, 60, 300]))]
        rows.append((i, a, [x for x in a if pick.random() < i / 60] + [pick.getrandbits(60) for _ in range(pick.choice([0, 1, 5, 50]))]))
    got = spark.createDataFrame(rows, "i long, a array<long>, b array<long>").select("i", versions.difference(F.col("a"), F.col("b")).alias("d"))
    for r in got.collect():
        a, b = map(set, rows[r.i][1:])
        assert sorted((t.n, t.x) for t in r.d) == sorted([(1, x) for x in a - b] + [(-1, x) for x in b - a])


def test_likeness_of_versions(spark):
    text = "\n".join(f"Line {i} of it." for i in range(20))
    rows = [(text, text), (text, text.replace("Line 3 ", "Row 3 ")), (text, "Else."), (None, ""), ("a. b. c.", "a. b. d."), (text, None)]
    got = [r.near for r in versions.compare(spark.createDataFrame(rows, "a string, b string"), "a", "b", "near").collect()]
    assert got == [1.0, 19 / 21, 0.0, 1.0, 0.5, 0.0]


def test_likeness_does_not_depend_on_the_number_of_lines(spark):
    line = lambda i, word: f"First {i}. Second {i}. Third {i}. The {word} {i}."
    text = lambda n, word: "\n".join(line(i, word) for i in range(n))
    rows = [(text(n, "old"), text(n, "new")) for n in (7, 8, 40)]
    got = versions.compare(spark.createDataFrame(rows, "a string, b string"), "a", "b", "near").collect()
    assert [r.near for r in got] == [0.6] * 3
