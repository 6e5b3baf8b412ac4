"""Connected components of a link table, computed with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.runtime import fresh_path

SALTS = 16


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Add to each edge (u, v) the smallest of u and its neighbours, as ``m``.

    The neighbours of one node are dealt over several keys, so a hub that half of all nodes link to is no hot key.
    """
    smallest = (edges.groupBy("u").agg(F.min("v").alias("m"))
                .select("u", F.least("u", "m").alias("m"),
                        F.explode(F.array(*[F.lit(i) for i in range(SALTS)])).alias("salt")))
    return edges.withColumn("salt", F.pmod(F.xxhash64("v"), F.lit(SALTS)).cast("int")).join(smallest, ["u", "salt"])


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (_with_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .filter("u > v").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    linked = _with_smallest(edges)
    return (linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(linked.select("u", F.col("m").alias("v")))
            .filter("u > v").distinct())


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Map each node of ``edges`` (long columns a and b, null-free) to the smallest node it can reach.

    Returns (node, component) for every node that is not itself the smallest of its component. Alternates large-star
    and small-star steps until the links form stars; each round's links go to a table in the shared folder, which
    cuts the lineage and survives lost executors. The number of rounds grows with the logarithm of the size.
    """
    spark = edges.sparkSession
    root = fresh_path(spark, "components")
    current = (edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
               .filter("u > v").distinct())
    before = None
    for step in range(max_rounds):
        current.write.parquet(f"{root}/{step}")
        current = spark.read.parquet(f"{root}/{step}")
        state = tuple(current.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if state == before or not state[0]:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        current = _small_star(_large_star(current))
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
