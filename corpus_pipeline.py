"""Preparation of a corpus for training: five stages, each over all documents that the stage before kept.

All stages but the last return documents with the columns they came with. Between stages the documents are written as
Parquet, so that a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import decontamination, line_dedup, near_duplicates, quality_model
from meterline.llm.reports import encoded, table
from meterline.llm.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality_model.without_rejected(docs, table(spark, folder, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many documents share, and count the characters anew."""
    own = {name: f"__own_{name}" for name in ("n_lines", "n_dropped") if name in docs.columns}  # the operator counts under these names
    kept = line_dedup.without_shared_lines(docs.withColumnsRenamed(own)).drop("n_lines", "n_dropped")
    kept = kept.withColumnsRenamed({name: old for old, name in own.items()})
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return near_duplicates.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of benchmark texts."""
    return decontamination.without_contaminated(docs, table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of the documents that are left, each checked by decoding."""
    return encoded(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` table of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
