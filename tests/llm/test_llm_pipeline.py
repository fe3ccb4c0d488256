"""The corpus pipeline over rows with null and repeated ids, and the parts that its stages add."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ridemart.llm import curriculum, quality

DOCS = "doc_id long, text string, lang string, source string, n_chars long, position long"


def prose(pick, words=120):
    """Made-up sentences."""
    word = lambda: "".join(pick.choices("abcdefghijklmnoprstuvw", k=pick.randint(2, 9)))
    return " ".join(" ".join(word() for _ in range(9)).capitalize() + "." for _ in range(words // 9))


def test_rows_without_an_id_of_their_own_pass_all_stages(spark, tmp_path):
    pick = random.Random(3)
    texts = [prose(pick) for _ in range(240)]
    rows = [(None if i % 6 == 0 else i % 60, t, "en", "ab"[i % 2], len(t), i) for i, t in enumerate(texts)]
    rows += [(i, "|||| $$ #### 00 11 || ##" * 30 + str(i), "en", "a", 1, i) for i in range(1000, 1060)]  # junk
    rows += [rows[0], rows[1], (None, None, None, None, None, None), (7, "", "en", "a", 0, 1)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    marks = [(i, 1) for i in range(60)]
    spark.createDataFrame(marks, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    seen = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/stage{number}")
        docs = spark.read.parquet(f"{tmp_path}/stage{number}")
        seen.append(docs)
    good, distinct, hidden, mixed, packed = seen
    assert all(d.columns == [c.split()[0] for c in DOCS.split(", ")] for d in seen[:-1])
    kept = [r.position for r in good.collect() if r.text in set(texts)]
    assert len(kept) > 0.95 * 242 and good.where("text LIKE '||||%'").count() < 6
    # repeated rows become one, and different texts under one id or none all stay
    assert sorted(r.position for r in distinct.collect() if r.text in set(texts)) == sorted(set(kept))
    assert hidden.count() == distinct.count()
    copies = mixed.where("text != ''").groupBy("position").count().toPandas()["count"]
    assert copies.max() <= 2 and len(copies) > 0.7 * len(set(kept))
    assert packed.where("piece = 0").count() == mixed.count()
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == packed.count()


@pytest.mark.parametrize("seed", range(4))
def test_a_very_long_document_leaves_no_source_short(spark, seed):
    rows = spark.range(10_000).select(F.col("id").alias("doc_id"), F.lit("a b c d e f").alias("text"), F.lit("a").alias("source"))
    long = spark.range(10_000, 10_001).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), 100_000).alias("text"), F.lit("a").alias("source"))
    got = curriculum.mix(rows.union(long), total=0.25, seed=seed).agg(F.sum("taken"), F.first("target"), F.max("copies")).first()
    assert got[0] == pytest.approx(got[1], rel=0.01) and got[2] == 1


def test_class_prior_needs_no_bad_labels():
    rng = np.random.default_rng(5)
    for share in (0.3, 0.7, 0.9):
        good = rng.normal(1, 1, (1500, 4))
        mixed = np.where(rng.random((4000, 1)) < share, rng.normal(1, 1, (4000, 4)), rng.normal(-1.5, 1, (4000, 4)))
        assert quality.class_prior(good, mixed) == pytest.approx(share, abs=0.07)
