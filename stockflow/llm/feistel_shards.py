"""A reproducible shuffle of rows into shards by a Feistel permutation of their numbers.

Rows get global numbers 0 to n - 1 without one task seeing them all: a hash deals rows to buckets,
buckets get offsets from their counts, and rows their place inside the bucket. A keyed Feistel
network then permutes the numbers. It permutes a square grid with a few more cells than there are
rows; cycle walking applies it again to the numbers that land outside. The new number p gives shard
p mod `shards` and slot p div `shards`. So shard sizes differ by one row at most, slots have no
gaps, and a row's place can be computed from its number alone.

Rows that are equal in all key columns, nulls included, are interchangeable: each gets a place of
its own, and which copy gets which does not matter. An empty table gives an empty one.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROUNDS = 6
#: Rows that one bucket holds on average while rows are numbered.
BUCKET_ROWS = 100_000


def numbered(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    """Rows with column _number from 0 to count - 1, in an order that only the keys decide."""
    order = F.xxhash64(*[part for k in keys for part in (F.col(k), F.col(k).isNull())])
    buckets = max(1, -(-count // BUCKET_ROWS))
    dealt = rows.withColumn("_order", order).withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    sizes = dealt.groupBy("_bucket").agg(F.count("*").alias("_size"))
    # One row for each bucket, so BUCKET_ROWS times fewer than the input.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy("_order", *keys)) - 1
    return (dealt.withColumn("_place", place).join(offsets, "_bucket")
            .withColumn("_number", F.col("_offset") + F.col("_place"))
            .drop("_order", "_bucket", "_place", "_offset"))


def permuted(number: Column, side: int, seed: int) -> Column:
    """One pass of the Feistel network over the grid of side * side numbers."""
    keys = F.array(*[F.lit(seed * ROUNDS + i) for i in range(ROUNDS)])
    start = F.struct(F.floor(number / side).alias("left"), F.pmod(number, F.lit(side).cast("long")).alias("right"))
    return F.aggregate(
        keys, start,
        lambda x, key: F.struct(
            x["right"].alias("left"),
            F.pmod(x["left"] + F.pmod(F.xxhash64(key, x["right"]), F.lit(side)), F.lit(side).cast("long")).alias("right")),
        lambda x: x["left"] * side + x["right"])


def longest_walk(spark: SparkSession, count: int, side: int, seed: int) -> int:
    """Passes that bring every number below `count` back below it.

    Only cells outside the range prolong a walk; there are about twice the square root of `count`.
    Walks enter at cells that no other outside cell leads to.
    """
    outside = spark.range(count, side * side)
    after = outside.select(permuted(F.col("id"), side, seed).alias("id"))
    walking = outside.join(after, "id", "left_anti")
    passes = 1
    while not walking.isEmpty():
        walking = walking.select(permuted(F.col("id"), side, seed).alias("id")).where(F.col("id") >= count)
        passes += 1
    return passes


def shuffled(rows: DataFrame, keys: list[str], shards: int, seed: int = 1) -> DataFrame:
    """Rows with columns shard (int) and slot (long)."""
    count = rows.count()
    side = isqrt(max(0, count - 1)) + 1
    passes = longest_walk(rows.sparkSession, count, side, seed)
    at = permuted(F.col("_number"), side, seed)
    if passes > 1:
        at = F.aggregate(F.sequence(F.lit(2), F.lit(passes)), at,
                         lambda x, _: F.when(x < count, x).otherwise(permuted(x, side, seed)))
    return (numbered(rows, keys, count).withColumn("_at", at)
            .withColumn("shard", F.pmod("_at", F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("_at") / shards)).drop("_number", "_at"))
