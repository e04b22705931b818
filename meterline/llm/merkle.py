"""Merkle manifest of a dataset: one digest that proves every row, and a short proof for each of them.

Leaves are digests of whole rows. Within a group (a source, say) they lie in order, and every three neighbours become
one parent until a single node is left; the groups' nodes are joined to the root in the same way.

The tree is built in blocks of six levels, each block in one task, so no group has to fit into one. A parent keeps a
copy of its hash state from before each of its children. To learn the root that a changed row would lead to, folding
resumes that state with the new digest and the siblings on its right; what lies left of it is never hashed again. Hash
states can't be stored, so a task restores those above its block once, for all rows of the block.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.tables import stored

FANOUT, BLOCK_LEVELS = 3, 6
BLOCK = FANOUT**BLOCK_LEVELS

#: A node's digest, its group, its number there (from 0), and how many nodes the group has at that level.
NODES = "grp string, place long, size long, digest string"
#: The joined digests of the siblings left and right of a node and of its parents, from the node to the root.
WAY = "left array<string>, right array<string>"


def record_digest(*values: Column) -> Column:
    """Lower-case hex SHA-256 of values: each as its UTF-8 length in bytes, a colon and the value; `-` stands for null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


class Block:
    """Up to six levels of parents over consecutive digests."""

    def __init__(self, digests: list[str], size: int):
        self.kept: list[list[tuple]] = []  # for each level and child: the parent's state before it, the siblings on both sides
        while len(self.kept) < BLOCK_LEVELS and size > 1:
            level, parents = [], []
            for start in range(0, len(digests), FANOUT):
                run, state = digests[start : start + FANOUT], sha256()
                for i, child in enumerate(run):
                    level.append((state.copy(), "".join(run[:i]), "".join(run[i + 1 :])))
                    state.update(child.encode())
                parents.append(state.hexdigest())
            self.kept.append(level)
            digests, size = parents, -(-size // FANOUT)
        (self.top,) = digests

    def way(self, place: int) -> list[tuple]:
        """States and siblings from one digest up to the top."""
        return [level[place // FANOUT**k] for k, level in enumerate(self.kept)]


def folded(digest: str, way: list[tuple]) -> str:
    """The top that a digest leads to: each parent's state resumes with the digest and what is right of it."""
    for state, _, right in way:
        state = state.copy()
        state.update((digest + right).encode())
        digest = state.hexdigest()
    return digest


def placed(rows: DataFrame, group: Column, *order: Column) -> DataFrame:
    """`rows` with their group as text (`grp`), their number in it by `order` (`place`, from 0) and its `size`.

    Rows are sorted over all tasks at once, so a group of any size is spread over many. A null group comes first.
    """
    keyed = rows.withColumn("grp", F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("")))
    ordered = keyed.repartitionByRange("grp", *order).sortWithinPartitions("grp", *order)
    ordered = stored(ordered.withColumn("__row", F.monotonically_increasing_id()), "merkle-order")
    task = F.shiftright("__row", 33).alias("__task")
    runs = ordered.groupBy("grp", task).agg(F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy("grp").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "grp", "__task", (F.coalesce(F.sum("__rows").over(before), F.lit(0)) - F.col("__first")).alias("__shift"),
        F.sum("__rows").over(Window.partitionBy("grp")).alias("size"),
    )
    joined = ordered.withColumn("__task", task).join(stored(runs, "merkle-runs"), ["grp", "__task"])
    return joined.withColumn("place", F.col("__row") + F.col("__shift")).drop("__row", "__task", "__shift")


def by_block(nodes: DataFrame):
    return nodes.groupBy("grp", F.floor(F.col("place") / BLOCK).alias("block"))


def in_order(nodes: pa.Table) -> tuple[pa.Table, Block]:
    nodes = nodes.sort_by("place")
    return nodes, Block(nodes["digest"].to_pylist(), nodes["size"][0].as_py())


def block_tops(nodes: DataFrame) -> DataFrame:
    """The node that each block of a level leads to, as the nodes of the level above."""

    def top(nodes: pa.Table) -> pa.Table:
        nodes, block = in_order(nodes)
        first = nodes.slice(0, 1).to_pylist()[0]
        above = {"grp": first["grp"], "place": first["place"] // BLOCK, "size": -(-first["size"] // BLOCK), "digest": block.top}
        return pa.Table.from_pylist([above])

    return stored(by_block(nodes.select("grp", "place", "size", "digest")).applyInArrow(top, NODES), "merkle-nodes")


def ways(nodes: DataFrame, beyond) -> DataFrame:
    """The way of each node to the root. `beyond` gives the ways of the last nodes, one for each group."""
    if nodes.where("size > 1").isEmpty():
        return beyond(nodes)

    def joined(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, block = in_order(nodes)
        (rest,) = above.to_pylist()
        own = [block.way(i) for i in range(len(nodes))]
        columns = {
            "left": pa.array([[step[1] for step in way] + rest["left"] for way in own], pa.list_(pa.string())),
            "right": pa.array([[step[2] for step in way] + rest["right"] for way in own], pa.list_(pa.string())),
            "top": pa.array([rest["top"]] * len(nodes), pa.string()),
            "root": pa.array([rest["root"]] * len(nodes), pa.string()),
        }
        return pa.table({"grp": nodes["grp"], "place": nodes["place"]} | columns)

    above = ways(block_tops(nodes), beyond).groupBy("grp", F.col("place").alias("block"))
    shape = f"grp string, place long, {WAY}, top string, root string"
    return stored(by_block(nodes).cogroup(above).applyInArrow(joined, shape), "merkle-ways")


def at_root(nodes: DataFrame) -> DataFrame:
    nothing = F.array().cast("array<string>")
    return nodes.select("grp", "place", nothing.alias("left"), nothing.alias("right"), F.col("digest").alias("top"), F.col("digest").alias("root"))


def over_groups(tops: DataFrame) -> DataFrame:
    """The ways of the groups' nodes through the tree that joins the groups."""
    nodes = placed(tops.select(F.col("grp").alias("name"), "digest"), F.lit(None), F.col("name"))
    joined = nodes.join(ways(nodes, at_root), ["grp", "place"])
    return joined.select(F.col("name").alias("grp"), F.lit(0).cast("long").alias("place"), "left", "right", F.col("digest").alias("top"), "root")


def manifest(rows: DataFrame, group: str = "source", key: str = "doc_id") -> DataFrame:
    """The place of each row in the Merkle tree of all rows, and whether a second copy of the data still fits it.

    `rows` has `group`, `key`, `leaf` (see record_digest) and `offered`, the digest of the same row in the copy to be
    checked. Returned for each row: `key`, `leaf`, `subroot` (of its group), `root`, the proof as `left` and `right` (the
    joined digests of the siblings at each level), `folded_root` (where `offered` leads) and `verified`.

    Groups lie in the bytewise order of their names, a null group first. Rows with one key lie in the order of their
    leaves, so repeated rows count each time. Null keys come first. Without rows the result is empty. Other columns are
    left out, and a row's length doesn't matter here.
    """
    leaves = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col("leaf").alias("digest"), "offered")
    leaves = placed(leaves, F.col("group"), F.col("key"), F.col("digest")).select("grp", "place", "size", "key", "digest", "offered")

    def proven(leaves: pa.Table, above: pa.Table) -> pa.Table:
        leaves, block = in_order(leaves)
        (rest,) = above.to_pylist()
        shared = [(sha256(left.encode()), left, right) for left, right in zip(rest["left"], rest["right"])]
        own = [block.way(i) + shared for i in range(len(leaves))]
        ends = [folded(digest, way) for digest, way in zip(leaves["offered"].to_pylist(), own)]
        columns = {
            "subroot": pa.array([rest["top"]] * len(leaves), pa.string()),
            "root": pa.array([rest["root"]] * len(leaves), pa.string()),
            "left": pa.array([[step[1] for step in way] for way in own], pa.list_(pa.string())),
            "right": pa.array([[step[2] for step in way] for way in own], pa.list_(pa.string())),
            "folded_root": pa.array(ends, pa.string()),
        }
        return pa.table({key: leaves["key"], "leaf": leaves["digest"]} | columns)

    above = ways(block_tops(leaves), over_groups).groupBy("grp", F.col("place").alias("block"))
    shape = f"`{key}` {rows.schema[key].dataType.simpleString()}, leaf string, subroot string, root string, {WAY}, folded_root string"
    checked = by_block(leaves).cogroup(above).applyInArrow(proven, shape)
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
