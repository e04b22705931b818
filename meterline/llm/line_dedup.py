"""Removal of lines that many documents share.

Lines are compared by a normalised key. Each document sends every key once, as a 128-bit hash; keys are counted in two
steps (by document and key, then by key), so a line found everywhere is added up before it is shuffled. Documents get
back only the hashes of lines they lose and put the rest together in the old order.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.tables import stored

MIN_CHARS = 40
MIN_DOCS = 5
BLANKS = " \t\n\v\f\r"


def line_keys(text: Column) -> Column:
    """Keys of the lines of a text: blanks at both ends stripped, A-Z lower-cased."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.split(lowered, "\n", -1), lambda line: F.trim(line, F.lit(BLANKS)))


def key_hash(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit("line"), key).alias("b"))


def long_key_hashes(text: Column, min_chars: int) -> Column:
    return F.transform(F.filter(line_keys(text), lambda key: F.char_length(key) >= min_chars), key_hash)


def shared_lines(docs: DataFrame, doc_id: str, text: str, min_chars: int, min_docs: int) -> DataFrame:
    """Hashes of keys that at least `min_docs` documents hold, with the largest id among them (`keeper`)."""
    hashes = F.array_distinct(long_key_hashes(F.col(text), min_chars))
    by_doc = docs.select(F.col(doc_id).alias("doc"), F.explode(hashes).alias("key")).distinct()
    counted = by_doc.groupBy("key").agg(F.count(F.lit(1)).alias("docs"), F.max("doc").alias("keeper"))
    return counted.where(F.col("docs") >= min_docs).drop("docs")


def without_shared_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """The documents with `text` rid of shared lines, and the columns n_lines and n_dropped (they replace others so named).

    A line goes if its key has at least `min_chars` characters and occurs in at least `min_docs` documents, except in
    the document with the largest id among them, which keeps all its copies. The other lines stay, joined by line
    breaks. A null or empty text is one empty line. Rows with one id count as one document; rows without id count as
    one document that keeps no shared line if another holds it.
    """
    docs = docs.drop("n_lines", "n_dropped")
    shared = stored(shared_lines(docs, doc_id, text, min_chars, min_docs), "shared-lines")
    hashes = F.array_distinct(long_key_hashes(F.col(text), min_chars))
    held = docs.select(F.col(doc_id).alias("__doc"), F.explode(hashes).alias("key"))
    lost = (
        held.join(shared, "key")
        .where(~F.col("__doc").eqNullSafe(F.col("keeper")))
        .groupBy("__doc")
        .agg(F.collect_set("key").alias("__lost_lines"))
    )
    joined = docs.join(lost, docs[doc_id].eqNullSafe(lost["__doc"]), "left").drop(lost["__doc"])
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(whole, "\n", -1)
    pairs = F.arrays_zip(lines.alias("line"), line_keys(whole).alias("key"))
    stays = lambda pair: ~F.array_contains(F.col("__lost_lines"), key_hash(pair["key"]))
    kept = F.transform(F.filter(pairs, stays), lambda pair: pair["line"])
    return (
        joined.withColumn("__kept_lines", F.when(F.col("__lost_lines").isNotNull(), kept))
        .withColumn("n_lines", F.size(lines).cast("long"))
        .withColumn("n_dropped", F.coalesce(F.col("n_lines") - F.size("__kept_lines"), F.lit(0)).cast("long"))
        .withColumn(text, F.when(F.col("__lost_lines").isNotNull(), F.array_join("__kept_lines", "\n")).otherwise(whole))
        .drop("__lost_lines", "__kept_lines")
    )
