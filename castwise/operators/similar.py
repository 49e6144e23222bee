"""Streamers with similar audiences, and recommendations made from them.

An audience is the set of accounts that follow a streamer. Overlaps are counted from pairs of streamers
that one account follows, each pair once and summed before the shuffle, so the work grows with the square
of what a single account follows, never with the size of an audience. Long follow lists are dealt to many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castwise.functions.joins import pairs_within

TOP_K = 10


def audiences(follow_user: DataFrame) -> DataFrame:
    """Distinct (follower_id, streamer_id)."""
    return follow_user.select("follower_id", "streamer_id").distinct()


def similar_streamers(audience: DataFrame, stage: Callable[[DataFrame, str], DataFrame], k: int = TOP_K) -> DataFrame:
    """Per streamer, the k others with the highest share of followers in both of those in either.

    ``audience`` has distinct rows; ties go to more shared followers, then to the lower id. ``stage`` writes
    an intermediate table and reads it back.
    """
    sizes = audience.groupBy("streamer_id").agg(F.count("*").alias("size"))
    pairs = (pairs_within(audience, "follower_id", "streamer_id", stage)
             .groupBy("a", "b").agg(F.count("*").alias("shared")))
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("streamer_id").alias(side), F.col("size").alias(f"size_{side}")), side)
    pairs = pairs.withColumn("similarity", F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared")))
    both = pairs.select("shared", "similarity", F.explode(F.array(
        F.struct(F.col("a").alias("streamer_id"), F.col("b").alias("similar_id")),
        F.struct(F.col("b").alias("streamer_id"), F.col("a").alias("similar_id")))).alias("p"))
    rank = Window.partitionBy("streamer_id").orderBy(F.desc("similarity"), F.desc("shared"), "similar_id")
    return (both.select("p.*", "shared", "similarity").withColumn("rank_no", F.row_number().over(rank))
            .where(F.col("rank_no") <= k)
            .select("streamer_id", "rank_no", "similar_id", "shared", "similarity"))


def recommend_streamers(audience: DataFrame, similar: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per follower, the k streamers it does not follow that are most like one it follows.

    ``because_id`` is the followed streamer with the highest similarity, the lowest id on a tie.
    """
    follows = audience.withColumnRenamed("follower_id", "user_id")
    found = (follows.withColumnRenamed("streamer_id", "because_id")
             .join(similar.select(F.col("streamer_id").alias("because_id"), F.col("similar_id").alias("streamer_id"),
                                  "similarity"), "because_id")
             .where("streamer_id != user_id").join(follows, ["user_id", "streamer_id"], "left_anti"))
    best = found.groupBy("user_id", "streamer_id").agg(
        F.max(F.struct("similarity", (-F.col("because_id")).alias("because"))).alias("best"))
    rank = Window.partitionBy("user_id").orderBy(F.desc("best.similarity"), "streamer_id")
    return (best.withColumn("rank_no", F.row_number().over(rank)).where(F.col("rank_no") <= k)
            .select("user_id", "rank_no", "streamer_id", (-F.col("best.because")).alias("because_id"),
                    F.col("best.similarity").alias("score")))


# Reference SQL (DuckDB dialect).

SIMILAR_STREAMERS_SQL = """
WITH f AS (SELECT DISTINCT follower_id, streamer_id FROM follow_user),
n AS (SELECT streamer_id, count(*) AS size FROM f GROUP BY 1),
o AS (SELECT x.streamer_id, y.streamer_id AS similar_id, count(*) AS shared
      FROM f x JOIN f y ON x.follower_id = y.follower_id AND x.streamer_id <> y.streamer_id GROUP BY 1, 2),
s AS (SELECT o.*, shared / (a.size + b.size - shared) AS similarity
      FROM o JOIN n a ON a.streamer_id = o.streamer_id JOIN n b ON b.streamer_id = o.similar_id)
SELECT streamer_id, CAST(row_number() OVER w AS INTEGER) AS rank_no, similar_id, shared, similarity FROM s
WINDOW w AS (PARTITION BY streamer_id ORDER BY similarity DESC, shared DESC, similar_id) QUALIFY row_number() OVER w <= 10
"""

RECOMMEND_STREAMERS_SQL = "WITH top AS (" + SIMILAR_STREAMERS_SQL + """),
f AS (SELECT DISTINCT follower_id, streamer_id FROM follow_user),
c AS (SELECT f.follower_id AS user_id, top.similar_id AS streamer_id, top.streamer_id AS because_id, similarity AS score
      FROM f JOIN top ON top.streamer_id = f.streamer_id
      WHERE top.similar_id <> f.follower_id AND NOT EXISTS (
        SELECT 1 FROM f g WHERE g.follower_id = f.follower_id AND g.streamer_id = top.similar_id)
      QUALIFY row_number() OVER (PARTITION BY f.follower_id, top.similar_id ORDER BY similarity DESC, top.streamer_id) = 1)
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS rank_no, streamer_id, because_id, score FROM c
WINDOW w AS (PARTITION BY user_id ORDER BY score DESC, streamer_id) QUALIFY row_number() OVER w <= 10
"""
