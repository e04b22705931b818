"""Groups of near-duplicate documents: those linked by word shingles with a Jaccard similarity of at least 0.8.

1. Each document becomes a set of five-word shingles; equal sets count once from then on.
2. Sets meet by min-hash bands. With 32 bands of 3 hashes, two sets at the threshold miss each other with a chance
   below 10^-9; more similar sets even less.
3. Sets that meet directly or through others form clusters. A signature tree joins the sets of a cluster exactly.
4. A cluster too large for a task is cut into blocks, which share a few sets. These mostly tie the blocks' groups
   together; then only the sets outside the cluster's largest group are compared with all blocks.
5. The similar pairs give the groups, as connected components.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.components import components
from meterline.llm.signature_tree import SignatureTree
from meterline.llm.tables import stored
from meterline.llm.words import FACTOR, SPACED, mix, pieces, powers, shingles_of, words_of
from meterline.session import bounded_broadcast, shuffled

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, BAND_HASHES = 32, 3
#: Sets that are compared in one task: small clusters are bundled up to this number, larger ones cut into blocks.
BLOCK_SETS = 1000
#: Sets of a large cluster that all of its blocks share, about.
SHARED_SETS = 20
#: Members of clusters, as pairs of ids, that every task may get instead of a shuffle of the texts.
BROADCAST_MEMBERS = 100_000

MULTIPLIERS = (mix(np.arange(1, BANDS * BAND_HASHES + 1, dtype=np.uint64) * np.uint64(FACTOR)) | np.uint64(1)).astype(np.uint32)
SIGNATURE = pa.struct([("n_shingles", pa.int64()), ("set_key", pa.binary()), ("bands", pa.list_(pa.int64()))])


def shingle_sets(texts: pa.Array, n: int):
    """The sorted set of shingle hashes of each text, with the min-hashes of the texts that have any."""
    for piece in pieces(texts):
        hashes, bounds = shingles_of(words_of(piece, SPACED), n)
        yield [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], hashes, bounds


def signatures(texts: pa.Array, n: int = SHINGLE_WORDS) -> pa.Array:
    """Size and digest of each text's set, and its min-hash bands."""
    rows = []
    for sets, hashes, bounds in shingle_sets(texts, n):
        some = np.flatnonzero(np.diff(bounds))
        bands = np.zeros((len(sets), BANDS), dtype=np.int64)
        if len(some):
            high = (hashes >> np.uint64(32)).astype(np.uint32)
            least = np.stack([np.minimum.reduceat(high * m, bounds[some]) for m in MULTIPLIERS], axis=1)
            grouped = (least.reshape(len(some), BANDS, BAND_HASHES).astype(np.uint64) * powers(FACTOR, 4)[1:]).sum(axis=2)
            bands[some] = mix(grouped + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
        for own, band in zip(sets, bands):
            key = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
            rows.append({"n_shingles": len(own), "set_key": key, "bands": band if len(own) else []})
    return pa.array(rows, SIGNATURE)


def clusters(sets: DataFrame) -> DataFrame:
    """Sets that share a band, directly or through others, as (id, cluster)."""
    banded = sets.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    edges = banded.join(shuffled(stored(shared.drop("n"), "near-bands")), "band").select(F.col("id").alias("a"), F.col("first").alias("b"))
    return components(edges).withColumnRenamed("component", "cluster")


def blocks_of(n: Column) -> Column:
    return F.ceil(n / BLOCK_SETS)


def dealt(members: DataFrame) -> DataFrame:
    """The task in which each member of a cluster is compared first; shared sets of a large cluster go to all its tasks."""
    bundles = max(1, members.count() // BLOCK_SETS)
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    own = members.join(shuffled(sizes), "cluster").withColumn("blocks", blocks_of(F.col("n")))
    shared = F.pmod(F.xxhash64("id", F.lit("shared")), F.ceil(F.col("n") / SHARED_SETS)) == 0
    every, one = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.array(F.pmod(F.xxhash64("id"), F.col("blocks")))
    own = own.withColumn("block", F.explode(F.when(shared, every).otherwise(one)))
    bundle = F.pmod(F.xxhash64("cluster"), F.lit(bundles))
    task = F.when(F.col("blocks") == 1, bundle).otherwise(F.xxhash64("cluster", "block"))
    return own.select("id", "cluster", task.alias("task"), F.when(F.col("blocks") > 1, shared).alias("shared"))


def dealt_again(similar: DataFrame) -> DataFrame:
    """Tasks for large clusters that the first links leave in several groups.

    Each pair of blocks has a task, but for pairs within the largest group, whose sets are linked already. That group
    holds whatever is linked, in any of the first tasks, with the shared set that has most such sets.
    """
    first = similar.where("shared is not null")
    sizes = first.groupBy("task", "b").agg(F.count(F.lit(1)).alias("n"))
    shared = first.where("shared").select("cluster", "task", "b", F.col("a").alias("hub"))
    hubs = shared.join(shuffled(sizes), ["task", "b"]).groupBy("cluster", "hub").agg(F.sum("n").alias("n"))
    hubs = hubs.groupBy("cluster").agg(F.max_by("hub", "n").alias("hub"))
    linked = shared.join(shuffled(hubs), ["cluster", "hub"]).select("task", "b", F.lit(True).alias("inside"))
    grouped = first.join(shuffled(linked), ["task", "b"], "left").groupBy("cluster", F.col("a").alias("id"))
    grouped = stored(grouped.agg(F.coalesce(F.bool_or("inside"), F.lit(False)).alias("inside")), "near-large")
    sizes = grouped.groupBy("cluster").agg(
        blocks_of(F.count_if("inside")).alias("many"), blocks_of(F.count_if(~F.col("inside"))).alias("few")
    )
    own, number = grouped.join(shuffled(sizes.where("few > 0")), "cluster"), F.xxhash64("id")
    few, many = F.col("few"), F.col("many")
    own = own.withColumn("block", F.when(F.col("inside"), few + F.pmod(number, many)).otherwise(F.pmod(number, few)))
    own = own.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("inside"), few).otherwise(few + many) - 1)))
    task = F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other"))
    return own.select("id", "cluster", task.alias("task"), F.lit(None).cast("boolean").alias("shared"))


LINKS = pa.schema([("cluster", pa.int64()), ("task", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("shared", pa.bool_())])


def links(table: pa.Table, percent: int, n: int) -> pa.Table:
    """Each document of the task (a) with the smallest one (b) that links within its cluster and task lead to."""
    found = []
    table = table.sort_by("cluster").combine_chunks()
    ids, owner, shared = table["id"].to_numpy(), table["cluster"].to_numpy(), table["shared"].to_pylist()
    if len(ids):
        texts = table["text"].chunk(0)
        cuts = np.flatnonzero(np.diff(owner)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(ids)]):
            sets = [s for own, _, _ in shingle_sets(texts[a:b], n) for s in own]
            some = [i for i, s in enumerate(sets) if len(s)]
            groups = SignatureTree([sets[i] for i in some]).connected(percent) if some else []
            least: dict[int, int] = {}
            task = table["task"][a].as_py()
            for place, g in sorted(zip((a + i for i in some), groups), key=lambda x: ids[x[0]]):
                i = int(ids[place])
                found.append((int(owner[a]), task, i, least.setdefault(g, i), shared[place]))
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*found), LINKS.types)] if found else LINKS.empty_table().columns, schema=LINKS)


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """For each document (doc_id, n_shingles, component_id): the size of its shingle set and the smallest id that links lead to.

    Words are separated by ASCII white space, A-Z lower-cased; a text of fewer than five words is one shingle. Null and
    empty texts have no shingles and no links. Ids are integers; rows that share one count as one document, and a row
    without an id is linked with nothing. Without documents the result is empty.
    """
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sign = F.arrow_udf(lambda texts: signatures(texts, shingle_words), "n_shingles long, set_key binary, bands array<long>")
    rows = stored(named.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*"), "near-signatures")
    known = rows.where("n_shingles > 0 and doc_id is not null")
    sets = stored(known.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "near-sets")

    def compared(members: DataFrame) -> DataFrame:
        texts = named.join(bounded_broadcast(members, BROADCAST_MEMBERS), named["doc_id"] == members["id"])
        tasks = texts.select("id", "cluster", "task", "shared", "text").groupBy("task")
        kind = "cluster long, task long, a long, b long, shared boolean"
        return stored(tasks.applyInArrow(lambda table: links(table, percent, shingle_words), kind), "near-links")

    members = stored(dealt(stored(clusters(sets), "near-clusters")), "near-members")
    similar = compared(members)
    if not members.where("shared is not null").isEmpty():
        again = stored(dealt_again(similar), "near-members")
        similar = similar if again.isEmpty() else similar.union(compared(again))
    groups = components(similar)
    by_set = sets.select("set_key", "id").join(shuffled(groups), "id", "left")
    by_set = stored(by_set.select("set_key", F.coalesce("component", "id").alias("component_id")), "near-groups")
    return rows.join(shuffled(by_set), "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without near duplicates of a document with a smaller id, and one row for each id.

    Which row of an id stays is not stated. Rows without an id are linked with nothing: all of them stay, equal ones too.
    """
    groups = near_duplicate_groups(docs, doc_id, text, **options)
    gone = stored(groups.where("component_id <> doc_id").select(F.col("doc_id").alias("__gone")).distinct(), "near-gone")
    small = bounded_broadcast(gone, BROADCAST_MEMBERS)
    kept = docs.join(small, docs[doc_id] == small["__gone"], "left_anti")
    counts = docs.groupBy(F.col(doc_id).alias("__repeated")).agg(F.count(F.lit(1)).alias("rows"))
    repeated = stored(counts.where("rows > 1 and __repeated is not null").select("__repeated"), "near-repeated")
    if repeated.isEmpty():
        return kept
    several = bounded_broadcast(repeated, BROADCAST_MEMBERS)
    same = kept[doc_id] == several["__repeated"]
    return kept.join(several, same, "left_anti").union(kept.join(several, same, "left_semi").dropDuplicates([doc_id]))
