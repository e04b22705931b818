"""Even shards that keep linked documents together, by balanced label propagation.

Documents are linked through shared keys (here: equal texts). Linked documents start side by side, the largest groups
first, and fill one shard after another, so that each border between shards cuts one group at most. The groups that are
cut then move to shards of their own members or others with room, as long as any of them gets onto fewer shards.
Documents without links then fill every shard to its exact size.

Only ids, sizes and hashes take part; texts are read once and never shuffled.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.tables import numbered, stored

SHARDS = 40
#: Bytes that a document takes besides its text.
OVERHEAD = 16


def described(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Ids, sizes and text hashes, with a number for each row so that repeated rows stay apart."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(whole) + OVERHEAD).cast("long").alias("size"),
        F.crc32(whole.cast("binary")).alias("text_crc32"),
        F.struct(F.xxhash64(whole).alias("a"), F.xxhash64(F.lit("text"), whole).alias("b")).alias("link"),
        F.monotonically_increasing_id().alias("row"),
    )


def propagated(groups: list[dict[int, int]], room: list[int]) -> list[dict[int, int]]:
    """How many members of each group every shard holds after the moves, from the same before them and each shard's room.

    A group moves as a whole, to the shard with most of its members if it fits there, else to the fewest shards that
    hold it. Each move leaves it on fewer shards than before, so the moves come to an end.
    """
    groups = [dict(held) for held in groups]
    moved = True
    while moved:
        moved = False
        for held in sorted(groups, key=lambda held: -sum(held.values())):
            left = sum(held.values())
            reach = [free + held.get(shard, 0) for shard, free in enumerate(room)]
            fits = [shard for shard, most in enumerate(reach) if most >= left]
            order = sorted(fits, key=lambda s: (-held.get(s, 0), reach[s])) or sorted(range(len(room)), key=lambda s: -reach[s])
            goal = {}
            for shard in order:
                if left:
                    goal[shard] = min(left, reach[shard])
                    left -= goal[shard]
            if len(goal) < len(held):
                room = [most - goal.get(shard, 0) for shard, most in enumerate(reach)]
                held.clear()
                held.update(goal)
                moved = True
    return groups


def lined_up(groups: DataFrame) -> DataFrame:
    """Each group's place (`start`) in a line of all linked documents, from groups (link, copies). Large groups come first."""
    larger = Window.orderBy(F.desc("copies")).rowsBetween(Window.unboundedPreceding, -1)  # one row for each size of a group
    sizes = groups.groupBy("copies").agg((F.count(F.lit(1)) * F.col("copies")).alias("docs"))
    before = sizes.select("copies", F.coalesce(F.sum("docs").over(larger), F.lit(0)).alias("before"))
    turns = numbered(groups, ["copies"], F.col("link"), "turn")
    return turns.join(before, "copies").select("link", "copies", (F.col("before") + F.col("turn") * F.col("copies")).alias("start"))


def even_shards(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's shard (0 to shards - 1) and its slot there, numbered without gaps from 0.

    The numbers of documents on two shards differ by one at most. Documents with equal texts are linked, null and empty
    texts among them; a group larger than a shard fills shards one after another. Of the groups that would fit on one
    shard, fewer than `shards` are split, and only if no shard has room for them. Repeated rows each take a slot. An
    empty table gives no rows.
    """
    table = stored(described(docs, doc_id, text), "shard-documents")
    groups = table.groupBy("link").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    total = table.count()
    least, larger = divmod(total, shards)
    capacities = [least + (shard < larger) for shard in range(shards)]
    ends = list(accumulate(capacities))

    def shard_at(place: Column) -> Column:
        beyond = F.lit(larger) + F.floor((place - larger * (least + 1)) / max(least, 1))
        return F.when(place < larger * (least + 1), F.floor(place / (least + 1))).otherwise(beyond).cast("int")

    lined = stored(lined_up(stored(groups, "shard-links")), "shard-line")
    lined = lined.withColumn("shard", shard_at(F.col("start")))
    cut = lined.where(F.col("shard") < shard_at(F.col("start") + F.col("copies") - 1)).select("start", "copies").collect()  # under `shards` rows
    linked = lined.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    parts = [
        {s: n for s, end in enumerate(ends) if (n := min(end, g.start + g.copies) - max(end - capacities[s], g.start)) > 0} for g in cut
    ]
    room = [min(size, max(0, end - linked)) for size, end in zip(capacities, ends)]
    moves = [
        F.struct(F.lit(g.start).cast("long").alias("start"), F.lit(upto).cast("long").alias("upto"), F.lit(shard).alias("shard"))
        for g, held in zip(cut, propagated(parts, room))
        for shard, upto in zip(held, accumulate(held.values()))
    ]

    members = stored(table.select("row", "link").join(lined.select("link", "start", "shard"), "link"), "shard-linked")
    placed = members.select("row", "shard")
    if moves:
        starts = [g.start for g in cut]
        split = numbered(members.where(F.col("start").isin(starts)).select("row", "start"), ["start"], F.col("row"), "turn", buckets=256)
        own = F.filter(F.array(*moves), lambda x: (x["start"] == F.col("start")) & (F.col("turn") < x["upto"]))[0]["shard"]
        placed = members.where(~F.col("start").isin(starts)).select("row", "shard").union(split.select("row", own.alias("shard")))
    placed = stored(placed, "shard-placed")

    used = placed.groupBy("shard").agg(F.count(F.lit(1)).alias("used"))
    capacity = docs.sparkSession.range(shards).select(
        F.col("id").cast("int").alias("shard"), F.expr(f"{least} + if(id < {larger}, 1, 0)").alias("capacity")
    )
    room = capacity.join(used, "shard", "left").withColumn("room", F.col("capacity") - F.coalesce("used", F.lit(0)))
    upto = F.sum("room").over(Window.orderBy("shard"))  # one row for each shard
    filled = room.select("shard", upto.alias("upto"), (upto - F.col("room")).alias("from")).where("upto > from")
    free = numbered(table.join(placed, "row", "left_anti").select("row"), [], F.col("row"), "turn")
    bounds = filled.agg(F.sort_array(F.collect_list(F.struct("upto", "shard"))).alias("bounds"))
    spread = free.join(F.broadcast(bounds)).select(
        "row", F.filter("bounds", lambda x: x["upto"] > F.col("turn"))[0]["shard"].alias("shard")
    )
    result = table.drop("link").join(placed.union(spread), "row")
    return numbered(result, ["shard"], F.col("row"), "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
