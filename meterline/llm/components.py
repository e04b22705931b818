"""Connected components of a graph of any size, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.tables import stored
from meterline.session import shuffled


def state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(edges: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, as (id, component), from undirected edges (a, b).

    Large-star and small-star steps take turns (Kiveris et al., 2014): ids hook onto the smallest id around them until
    every component is one star. Each step is stored, so the plan stays short and a lost executor costs one step.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, last = stored(edges, "components"), None
    while (now := state(edges)) != last:
        last = now
        both = edges.union(edges.select("b", "a"))
        lowest = stored(both.groupBy("a").agg(F.min("b").alias("low")), "component-lows")
        larger = both.where("b > a").join(shuffled(lowest), "a")
        large = larger.select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        large = stored(large, "components")
        lowest = stored(large.groupBy("a").agg(F.min("b").alias("low")), "component-lows")
        hooked = large.join(shuffled(lowest), "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(hooked.union(lowest.select("a", F.col("low").alias("b"))).distinct(), "components")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
