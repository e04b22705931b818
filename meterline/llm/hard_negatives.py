"""Hard negatives: for an anchor and one of its nearest rows of the same label, the nearest rows of other labels that score
almost as high. Scores are exact inner products of whole numbers.

All rows are indexed by a tree. Each of its nodes has a few split points; a row belongs to the nearest of them, and so
on down to a leaf. Every split point knows the range of its distances to the rows under each of its siblings. A search
has a window of scores, which means a ring of distances around the anchor: a sibling whose range the ring can't meet is
left out with all that lies under it. What remains is compared row by row, so nothing is missed.

The tree is fitted on a bounded sample, its ranges on all rows. Anchors are taken in blocks of bounded size. Each block
is sent to all tasks, which read the indexed rows where they lie: no row is shuffled for a search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.tables import stored
from meterline.session import run_folder

#: Rows that the tree is fitted on, split points of a node, and sampled rows at which a node becomes a leaf.
SAMPLE, FANOUT, LEAF_SAMPLE = 4096, 8, 64
#: Anchors that are searched for at once, about, and rows that they are compared with at once.
ANCHOR_BLOCK, ROW_BLOCK = 4096, 1024
#: Candidates that a task holds before it sorts out all but the best.
CANDIDATES = 400_000
#: Room for rounding when distances are compared.
SLACK = 1e-6


@dataclass
class Node:
    points: np.ndarray
    children: list  # nodes, or numbers of leaves
    low: np.ndarray = field(init=False)  # least distance from split point i to rows under child j
    high: np.ndarray = field(init=False)
    norms: np.ndarray = field(init=False)  # least and greatest squared length under each child

    def __post_init__(self):
        k = len(self.points)
        self.low, self.high = np.full((k, k), np.inf), np.full((k, k), -np.inf)
        self.norms = np.array([[np.inf] * k, [-np.inf] * k])

    def distances(self, rows: np.ndarray) -> np.ndarray:
        squares = (rows**2).sum(1)[:, None] + (self.points**2).sum(1) - 2 * rows @ self.points.T
        return np.sqrt(np.maximum(squares, 0))


class Tree:
    def __init__(self, sample: np.ndarray):
        self.nodes: list[Node] = []
        self.leaves = 0
        self.root = self.split(np.unique(sample, axis=0))

    def split(self, rows: np.ndarray):
        """A node over different rows, or a leaf where there are few. Split points lie far from one another."""
        if len(rows) <= LEAF_SAMPLE:
            self.leaves += 1
            return self.leaves - 1
        chosen = [0]
        nearest = ((rows - rows[0]) ** 2).sum(1)
        while len(chosen) < FANOUT:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, ((rows - rows[chosen[-1]]) ** 2).sum(1))
        node = Node(rows[chosen], [])
        self.nodes.append(node)
        side = node.distances(rows).argmin(1)
        node.children = [self.split(rows[side == j]) for j in range(FANOUT)]
        return node

    def leaves_of(self, rows: np.ndarray, widen: bool = False) -> np.ndarray:
        """The leaf of each row; with `widen`, the ranges on the way take the rows in."""
        leaf = np.zeros(len(rows), np.int32)
        waiting = [(self.root, np.arange(len(rows)))]
        while waiting:
            node, members = waiting.pop()
            if not isinstance(node, Node):
                leaf[members] = node
                continue
            distances = node.distances(rows[members])
            side = distances.argmin(1)
            for j, child in enumerate(node.children):
                here = side == j
                if not here.any():
                    continue
                if widen:
                    node.low[:, j] = np.minimum(node.low[:, j], distances[here].min(0))
                    node.high[:, j] = np.maximum(node.high[:, j], distances[here].max(0))
                    squares = (rows[members[here]] ** 2).sum(1)
                    node.norms[:, j] = min(node.norms[0, j], squares.min()), max(node.norms[1, j], squares.max())
                waiting.append((child, members[here]))
        return leaf

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
        """For each leaf, the anchors that may score between `low` and `high` with rows of it."""
        found = [np.empty(0, np.int64)] * self.leaves
        squares = (anchors**2).sum(1)
        waiting = [(self.root, np.arange(len(anchors)))]
        while waiting:
            node, alive = waiting.pop()
            if not isinstance(node, Node):
                found[node] = alive
                continue
            to_points = node.distances(anchors[alive])
            for j, child in enumerate(node.children):
                if node.norms[0, j] > node.norms[1, j]:
                    continue  # no row lies under it
                # A score s means the squared distance |anchor|^2 + |row|^2 - 2 s: the window becomes a ring.
                outer = squares[alive] + node.norms[1, j] - 2 * low[alive]
                inner = squares[alive] + node.norms[0, j] - 2 * high[alive]
                far, near = (np.sqrt(np.maximum(x, 0))[:, None] for x in (outer, inner))
                room = SLACK * (1 + to_points + node.high[:, j])
                meets = (to_points - far <= node.high[:, j] + room) & (to_points + far >= node.low[:, j] - room)
                meets &= near - to_points <= node.high[:, j] + room
                waiting.append((child, alive[meets.all(1) & (outer >= -SLACK * (1 + squares[alive] + node.norms[1, j]))]))
        return found


def whole_vectors(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """Vectors times `scale`, rounded down, as rows of a matrix; short ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
    return rows


@dataclass
class Search:
    """What a block of anchors looks for: for each anchor, windows of scores among rows of its own label or of others."""

    ids: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    low: np.ndarray  # anchors x windows
    high: np.ndarray
    same_label: bool
    wanted: int

    def best(self, found: list[np.ndarray]) -> np.ndarray:
        """Of candidates (anchor, window, score, row id), the highest scores of each window; least ids first among equals."""
        all_found = np.concatenate(found, axis=1)
        anchor, window, score, row = all_found
        order = np.lexsort((row, -score, window, anchor))
        group = anchor[order] * self.low.shape[1] + window[order]
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        place = np.arange(len(group)) - np.repeat(starts, np.diff(np.r_[starts, len(group)]))
        return all_found[:, order[place < self.wanted]]

    def run(self, batches: Iterator[pa.RecordBatch], tree: Tree, width: int, scale: int) -> Iterator[pa.RecordBatch]:
        """The best rows of one task."""
        reached = tree.reached(self.vectors, self.low.min(1), self.high.max(1))
        floor, found, held = self.low.copy(), [np.empty((4, 0), np.int64)], 0
        for batch in batches:
            leaves = batch["leaf"].to_numpy()
            borders = np.flatnonzero(np.r_[True, leaves[1:] != leaves[:-1]])
            for first, end in zip(borders, np.r_[borders[1:], len(leaves)]):
                anchors = reached[leaves[first]]
                for start in range(first, end if len(anchors) else first, ROW_BLOCK):
                    rows = batch.slice(start, min(ROW_BLOCK, end - start))
                    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
                    scores = self.vectors[anchors] @ whole_vectors(rows["embedding"], width, scale).T
                    fits = (self.labels[anchors][:, None] == labels) == self.same_label
                    fits &= self.ids[anchors][:, None] != ids
                    for w in range(floor.shape[1]):
                        a, r = np.nonzero(fits & (scores >= floor[anchors, w][:, None]) & (scores <= self.high[anchors, w][:, None]))
                        found.append(np.stack([anchors[a], np.full(len(a), w), scores[a, r].astype(np.int64), ids[r]]))
                        held += len(a)
                    if held > CANDIDATES:
                        found = [self.best(found)]
                        held = found[0].shape[1]
                        group, count = np.unique(found[0][0] * floor.shape[1] + found[0][1], return_counts=True)
                        full = count == self.wanted  # a window with all it wants takes nothing below its last score
                        last = found[0][2][np.cumsum(count) - 1]
                        floor.flat[group[full]] = last[full]
        anchor, window, score, row = self.best(found)
        yield pa.RecordBatch.from_pydict({"anchor_id": self.ids[anchor], "window": window, "score": score, "vec_id": row})

    def over(self, index: Index) -> DataFrame:
        """The best rows of all tasks: anchor_id, window, rank (from 1), vec_id and score."""
        search, tree, width, scale = self, index.tree, index.width, index.scale
        found = index.rows.mapInArrow(
            lambda batches: search.run(batches, tree, width, scale), "anchor_id long, window long, score long, vec_id long"
        )
        order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= self.wanted)


@dataclass
class Index:
    """All rows by leaf, and the tree with a part of the sample to start from."""

    rows: DataFrame
    tree: Tree
    width: int
    scale: int
    sample: pa.Table

    def first_bounds(self, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray, wanted: int) -> np.ndarray:
        """A score that each anchor's last wanted row of its own label reaches at least, from the sample alone."""
        scores = vectors @ whole_vectors(self.sample["embedding"], self.width, self.scale).T
        others = (labels[:, None] != self.sample["label"].to_numpy()) | (ids[:, None] == self.sample["vec_id"].to_numpy())
        scores[others] = -np.inf
        if scores.shape[1] < wanted:
            return np.full(len(ids), -np.inf)
        return np.partition(scores, -wanted, axis=1)[:, -wanted]


def usable(vectors: DataFrame) -> DataFrame:
    """One row for each vec_id that has a label and a vector of finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    one = whole.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", "embedding")).alias("row"))
    return one.select("vec_id", F.col("row.label").cast("long").alias("label"), "row.embedding")


def indexed(rows: DataFrame, most_wanted: int, scale: int) -> Index:
    """The index over usable rows. Of copies (equal vectors and labels), only those with the least ids can ever be among
    the best, so one more than are wanted stay; Spark drops the others before it shuffles them."""
    copies = Window.partitionBy("embedding", "label").orderBy("vec_id")
    rows = stored(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= most_wanted + 1).drop("copy"), "vectors")
    width = rows.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0]
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    tree = Tree(whole_vectors(sample["embedding"], width, scale))

    def with_leaf(batches):
        for batch in batches:
            leaves = tree.leaves_of(whole_vectors(batch["embedding"], width, scale))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], [*batch.schema.names, "leaf"])

    shape = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", leaf int"
    by_leaf = rows.mapInArrow(with_leaf, shape).repartitionByRange("leaf", "vec_id").sortWithinPartitions("leaf", "vec_id")
    by_leaf = stored(by_leaf, "vectors-by-leaf")

    def ranges(batches):
        for batch in batches:
            tree.leaves_of(whole_vectors(batch["embedding"], width, scale), widen=True)
        for number, node in enumerate(tree.nodes):
            for part in ("low", "high", "norms"):
                yield pa.RecordBatch.from_pydict({"node": [number], "part": [part], "found": [getattr(node, part).ravel()]})

    # One row for each node and task is left to merge, whatever the number of rows.
    for number, part, place, low, high in (
        by_leaf.mapInArrow(ranges, "node long, part string, found array<double>")
        .select("node", "part", F.posexplode("found").alias("place", "value"))
        .groupBy("node", "part", "place").agg(F.min("value"), F.max("value")).collect()
    ):
        values = getattr(tree.nodes[number], part)
        least = part == "low" or part == "norms" and place < values.shape[1]
        values.flat[place] = low if least else high
    return Index(by_leaf, tree, width, scale, sample)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its best `positives`, the best `negatives` that score from `least_percent` percent of the
    positive's score up to that score: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    `vectors` has vec_id, embedding and label; `anchors` tells which of its rows are anchors. Components are multiplied by
    `scale` and rounded down; scores are exact below 2**53. Higher scores come first, and least ids among equal ones.

    Rows without an id, a label or a vector, or with a component that is null or not finite, take no part. Of rows that
    repeat an id, the one with the least label and vector counts. Short vectors are filled up with zeros. Without
    vectors the result is empty; an anchor without a row that fits has none. Other columns are ignored.
    """
    rows = stored(usable(vectors), "usable-vectors")
    index = indexed(rows, max(positives, negatives), scale)
    chosen = rows.where(anchors)
    blocks = -(-chosen.count() // ANCHOR_BLOCK)
    result = run_folder(vectors.sparkSession, "hard-negatives")
    shape = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark = vectors.sparkSession
    spark.createDataFrame([], shape).write.parquet(f"{result}/block=-1")
    for number in range(blocks):
        block = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        if not len(block):
            continue
        ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
        own = whole_vectors(block["embedding"], index.width, scale)
        low = index.first_bounds(ids, own, labels, positives)[:, None]
        near = Search(ids, own, labels, low, np.full(low.shape, np.inf), True, positives).over(index).toPandas()
        near = near[near.score >= 0]  # below 0, the window's start lies above its end
        # A window for each positive; those that an anchor lacks stay empty.
        place = {x: i for i, x in enumerate(ids)}
        at = near.anchor_id.map(place).to_numpy(int), near["rank"].to_numpy(int) - 1
        low, high = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
        low[at], high[at] = -(-least_percent * near.score.to_numpy(object) // 100), near.score
        found = Search(ids, own, labels, low, high, False, negatives).over(index)
        pairs = spark.createDataFrame(
            near.assign(window=near["rank"] - 1)[["anchor_id", "window", "vec_id", "score"]], "anchor_id long, window long, positive_id long, positive_score long"
        )
        found.join(F.broadcast(pairs), ["anchor_id", "window"]).select(
            "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.parquet(f"{result}/block={number}")
    return spark.read.schema(shape).parquet(result).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
