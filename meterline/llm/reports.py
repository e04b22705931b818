"""Each operator applied to the whole `documents` table of a folder.

The reports return ids, counts and digests of what an operator does; the operators themselves return texts and spans.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import (
    archives,
    decontamination,
    line_dedup,
    near_duplicates,
    packing,
    personal_data,
    quality_model,
    quality_rules,
    repeats,
    sentence_pieces,
    sharding,
)
from meterline.llm.tables import stored
from meterline.session import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def covered(spans: Column) -> Column:
    """Total length of an array of spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda had, x: had + x["end"] - x["start"])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of `benchmark` texts, how many of their words, and from which items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.with_matches(docs, table(spark, folder, "benchmark"), "m").select(
        "doc_id",
        "m.n_words",
        covered(F.col("m.hits")).alias("n_hit"),
        F.size("m.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("m.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("m.hits") > 0).alias("contaminated"),
        F.col("m.longest.item").alias("longest_item"),
        F.col("m.longest.start").alias("longest_start"),
        F.col("m.longest.words").alias("longest_words"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document and whether quality rules keep it, with cutoffs proven on `labels` for each language."""
    judged = quality_rules.judged(table(spark, folder, "documents"), table(spark, folder, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "broken_rules")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document had and lost because many documents share them, and a digest of the text that is left."""
    kept = line_dedup.without_shared_lines(table(spark, folder, "documents").select("doc_id", "text"))
    digest = F.sha2(F.col("text").cast("binary"), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and slot for each document: shards differ by one document at most, and equal texts share one where they fit."""
    shards = sharding.even_shards(table(spark, folder, "documents"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as byte-pair token ids, packed into rows of 2048."""
    return packing.packed(table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in strings of 400 bytes that occur elsewhere too, and a digest of what is left."""
    kept = repeats.without_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, named by its smallest id."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))


def joined_names(found: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, and how often each of the kinds that are always reported occurs."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", personal_data.personal_spans(F.col("text")).alias("found"))
    kinds = personal_data.BASE_KINDS
    number = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda x: x["kind"].isin(kinds))
    return found.select(
        "doc_id", *map(number, kinds),
        F.sha2(joined_names(base).cast("binary"), 256).alias("base_sha256"),
        joined_names(F.col("found")).alias("spans"),
    )


def documents_as_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document, and whether they decode to the same text."""
    return encoded(table(spark, folder, "documents"))


def encoded(docs: DataFrame) -> DataFrame:
    ids, decoded = sentence_pieces.piece_columns(docs)
    same = decoded == F.replace(F.coalesce("text", F.lit("")), F.lit(sentence_pieces.BLANK), F.lit(" "))
    return docs.select("doc_id", ids.alias("ids"), same.alias("decodes_to_text")).withColumn("n_pieces", F.size("ids"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good by the weak-label classifier, and whether it is kept."""
    docs = table(spark, folder, "documents")
    model = quality_model.fitted(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", quality_model.quality_score(docs, model).alias("score"))
    return scored.withColumn("kept", F.col("score") >= quality_model.KEEP_FROM)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each of the `pages` as a web archive holds it: its payload's size and digest, and the page it repeats, if any."""
    target = run_folder(spark, "page-archives")
    archives.write_archives(table(spark, folder, "pages"), target)
    records = archives.read_records(spark, target)
    # Digests are taken, so only the metadata's payloads are stored.
    records = stored(records.withColumn("payload", F.when(F.col("type") == "metadata", F.col("payload"))), "archive-records")
    page = F.regexp_extract(F.col("metadata.payload").cast("string"), "page_id: (-?[0-9]+)", 1).try_cast("long")
    found = archives.captures(records).select(
        page.alias("page_id"), "response.payload_bytes", "response.payload_digest", F.col("type").alias("record_type"), "record_id", "refers_to"
    )
    found = stored(found, "page-captures")
    kept = found.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("kept_page"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    revisits = found.where("record_type = 'revisit'").join(kept, "refers_to", "left").select(*columns, F.col("kept_page").alias("refers_to"))
    responses = found.where("record_type = 'response'").select(*columns, F.lit(None).cast("long").alias("refers_to"))
    return responses.union(revisits)
