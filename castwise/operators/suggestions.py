"""Friends to suggest: people with whom a user shares friends."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castwise.functions.joins import pairs_within
from castwise.operators.reads import accepted_friends

TOP_K = 10


def suggest_friends(friend: DataFrame, app_user: DataFrame, stage: Callable[[DataFrame, str], DataFrame],
                    k: int = TOP_K) -> DataFrame:
    """user_id, rank_no, candidate_id and common: the k users who share the most friends with each user.

    Pairs with a friendship or request in either direction, accepted or not, are left out. Ties go to the
    lower id. Shared friends need not have an account any more. ``stage`` writes an intermediate table and
    reads it back.
    """
    friends = stage(accepted_friends(friend).where("user_id != friend_id")
                    .join(app_user.select(F.col("id").alias("user_id")), "user_id", "left_semi"), "friends")
    common = (pairs_within(friends, "friend_id", "user_id", stage)
              .groupBy("a", "b").agg(F.count("*").alias("common")))
    asked = friend.select(F.least("sender_id", "receiver_id").alias("a"), F.greatest("sender_id", "receiver_id").alias("b"))
    both = common.join(asked, ["a", "b"], "left_anti").select("common", F.explode(F.array(
        F.struct(F.col("a").alias("user_id"), F.col("b").alias("candidate_id")),
        F.struct(F.col("b").alias("user_id"), F.col("a").alias("candidate_id")))).alias("p"))
    rank = Window.partitionBy("user_id").orderBy(F.desc("common"), "candidate_id")
    return (both.select("p.*", "common").withColumn("rank_no", F.row_number().over(rank)).where(F.col("rank_no") <= k)
            .select("user_id", "rank_no", "candidate_id", "common"))


# Reference SQL (DuckDB dialect).

SUGGEST_FRIENDS_SQL = """
WITH f AS (SELECT sender_id AS u, receiver_id AS v FROM friend WHERE accepted AND sender_id <> receiver_id
           UNION SELECT receiver_id, sender_id FROM friend WHERE accepted AND sender_id <> receiver_id),
c AS (SELECT x.u AS user_id, y.u AS candidate_id, count(*) AS common FROM f x JOIN f y ON x.v = y.v AND x.u <> y.u
      WHERE x.u IN (SELECT id FROM app_user) AND y.u IN (SELECT id FROM app_user) GROUP BY 1, 2)
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS rank_no, candidate_id, common FROM c
WHERE NOT EXISTS (SELECT 1 FROM friend r WHERE r.sender_id = user_id AND r.receiver_id = candidate_id)
  AND NOT EXISTS (SELECT 1 FROM friend r WHERE r.sender_id = candidate_id AND r.receiver_id = user_id)
WINDOW w AS (PARTITION BY user_id ORDER BY common DESC, candidate_id) QUALIFY row_number() OVER w <= 10
"""
