"""Joins that stay even when very many rows have the same key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is frequent if it holds more than one in this many of all rows, so there are never more
# frequent keys than this.
FREQUENT = 10_000


def join_frequent(rows: DataFrame, groups: DataFrame, on: list[str], total: int) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per key and its number of rows as ``copies``.

    ``total`` is the number of rows. Frequent keys are joined by a broadcast, which their number
    bounds, without moving their rows; only the others are shuffled, and none of those fills a task.
    ``rows`` is read twice, so it should be stored.
    """
    frequent = groups.where(F.col("copies") > total / FREQUENT)
    others = rows.join(F.broadcast(frequent.select(*on)), on, "left_anti").join(groups, on)
    return rows.join(F.broadcast(frequent), on).unionByName(others)


def pairs_within(rows: DataFrame, group: str, member: str, stage: Callable[[DataFrame, str], DataFrame],
                 tile: int = 1_000) -> DataFrame:
    """Every pair (a, b) of members with a < b that share a group, once for each group they share.

    ``rows`` has distinct pairs of group and member. The members of a group of more than ``tile`` are dealt to
    slices, and every two slices meet in a key of their own, so no task gets all pairs of a large group.
    ``stage`` stores the sizes of large groups, so that a join with them can split a frequent group.
    """
    large = stage(rows.groupBy(group).agg(F.ceil(F.count("*") / tile).alias("_slices")).where("_slices > 1"), "large_groups")
    dealt = (rows.join(large, group, "left").withColumn("_slices", F.coalesce("_slices", F.lit(1)))
             .select(group, member, F.expr(f"pmod(xxhash64({member}), _slices)").alias("_slice"),
                     F.expr("sequence(0L, _slices - 1)").alias("_others")))
    left = dealt.select(group, F.col(member).alias("a"), F.col("_slice").alias("_i"), F.explode("_others").alias("_j"))
    right = dealt.select(group, F.col(member).alias("b"), F.explode("_others").alias("_i"), F.col("_slice").alias("_j"))
    return left.join(right, [group, "_i", "_j"]).where("a < b").select("a", "b")
