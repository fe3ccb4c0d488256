"""Entry points of the training-data operators: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` holds the tables ``documents``, ``labels``, ``embeddings`` and ``pages`` as
``<name>.parquet``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.llm import collocations, curriculum, html_text, minhash, packing, pseudonyms, quality, simhash, topk

KEY_CONF = "spark.ridemart.pseudonym.key"


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer of packed sequences, in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret behind pseudonyms: ``spark.ridemart.pseudonym.key``, or a new one for this run, whose
    pseudonyms are linked with each other but cannot be turned back."""
    return spark.conf.get(KEY_CONF, None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with their personal data replaced, and how many values that were."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark), count_col="n_replaced")


def packed_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    docs = _table(spark, base_dir, "documents")
    return packing.pack(packing.tokenised(docs, tokenizer or tokenizer_file()))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document a curriculum over all sources takes, and at which points of training."""
    return curriculum.mix(_table(spark, base_dir, "documents")).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones that are not held out."""
    return quality.quality_scores(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten other embeddings with the largest inner product, for each whose id is divisible by 100."""
    vectors = topk.whole_numbers(_table(spark, base_dir, "embeddings"))
    return topk.top_k(vectors.where("id % 100 = 0"), vectors)


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract(_table(spark, base_dir, "pages"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the smallest id among those that share at least 85% of its three-word shingles."""
    return minhash.near_duplicates(_table(spark, base_dir, "documents"))


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return collocations.collocations(_table(spark, base_dir, "documents"))
