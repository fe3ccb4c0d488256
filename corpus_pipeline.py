"""From crawled documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, sf_dir), works on all documents its predecessor kept, and returns a DataFrame.
:func:`run` writes every stage's result as Parquet to the shared folder and reads it again for the next, so
that a lost executor costs the stage it was working on and no more.

Rows are told apart by their place in the stored files, so null and repeated ids don't matter: each such row is judged by
its own text.  Null and empty texts are scored like any other text; of several equal ones, one row stays.  Extra columns are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart import storage
from ridemart.llm import curriculum, jobs, packing, pseudonyms, quality, simhash


ROW = "__row"


def with_places(docs: DataFrame) -> DataFrame:
    """Stored documents with the place of each row in their files, which is the same whenever they are read."""
    return docs.withColumn(ROW, F.concat_ws(" ", F.hex(F.xxhash64("_metadata.file_path")), "_metadata.row_index"))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(with_places(docs), row_col=ROW).drop(ROW)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with pseudonyms for personal data."""
    return pseudonyms.pseudonymise(docs, jobs.pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, as often as it takes them, in training order."""
    docs = with_places(docs)
    return curriculum.in_training_order(docs, curriculum.mix(docs, row_col=ROW), ROW).drop(ROW)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack(packing.tokenised(docs, jobs.tokenizer_file()))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = storage.write_table(stage(spark, docs, sf_dir), storage.table_location(spark, sf_dir, f"corpus/stage={number}"))
    return docs
