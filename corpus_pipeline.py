"""Prepare a folder's ``documents`` for training: language, near-duplicates, personal data, batches.

Each stage takes the documents that the one before kept.  Its result is written
and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import language_id, length_buckets, personal_data, simhash
from tillroll.llm.storage import stored, unused_name
from tillroll.llm.token_counts import VOCABULARY
from tillroll.sources.inputs import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those far from every language that the labels name."""
    name = unused_name(docs, "language")
    found = language_id.with_language(docs, language_id.fit(docs), name)
    return found.where(~F.col(f"{name}.rejected")).drop(name)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group, that with the smallest id; rows are told apart even if they share an id or have none."""
    row = unused_name(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    found = simhash.near_duplicates(rows, key=row).withColumnRenamed("doc_id", row)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = found.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(F.min_by(row, order).alias(row))
    return rows.join(first, row, "left_semi").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    masked = personal_data.mask(docs, personal_data.fit(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in a training batch of similar lengths."""
    return length_buckets.packed_by_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", mask_personal_data),
    ("batches", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batches of all documents that the stages keep."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
