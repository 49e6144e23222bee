"""Follows: applying follow and unfollow commands, keeping streamers' followers in step.

An edge is a (follower, streamer) pair; repeated rows count once. A follow of a missing
edge inserts it (+1 follower), an unfollow of an existing edge deletes all its rows (-1);
anything else changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castwise.functions import latest_per_key, trunc_seconds
from castwise.operators.actions import commands, known_ids, with_flag


def existing_edges(follow_user: DataFrame) -> DataFrame:
    return (follow_user.select("follower_id", "streamer_id").distinct()
            .withColumn("_initial", F.lit(True)))


def applied_follow_changes(action_log: DataFrame, app_user: DataFrame, follow_user: DataFrame,
                           edges: DataFrame | None = None, copies: bool = True) -> DataFrame:
    """Follow/unfollow commands that apply: seq, ts, follower_id, streamer_id, is_follow, initial.

    ``initial`` tells whether the edge exists before the first command; ``edges``
    (follower_id, streamer_id, _initial) overrides the edges derived from ``follow_user``.
    """
    c = commands(action_log, "follow", "unfollow", columns=[
        "seq", "ts", F.col("actor_id").alias("follower_id"),
        F.col("target_user_id").alias("streamer_id"), (F.col("kind") == "follow").alias("is_follow")], copies=copies)
    c = c.where(F.col("streamer_id").isNotNull() & ~(F.col("is_follow") & F.col("ts").isNull()))
    users = known_ids(app_user)
    c = with_flag(c, "follower_id", users, "_f_ok")
    c = with_flag(c, "streamer_id", users, "_s_ok")
    c = c.where(F.col("_f_ok") & F.col("_s_ok")).drop("_f_ok", "_s_ok")
    edges = edges if edges is not None else existing_edges(follow_user)
    return (c.join(edges, ["follower_id", "streamer_id"], "left")
            .withColumn("initial", F.coalesce("_initial", F.lit(False))).drop("_initial"))


def effective_follow_changes(applied: DataFrame) -> DataFrame:
    """Changes that insert or delete an edge: seq, counter, actor_id, old_id, new_id, ts, is_follow.

    One account's commands about one streamer are few, so a window per pair stays small.
    """
    pair = Window.partitionBy("follower_id", "streamer_id").orderBy("seq")
    c = applied.withColumn("_before", F.coalesce(F.lag("is_follow").over(pair), "initial"))
    c = c.where(F.col("_before") != F.col("is_follow"))
    return c.select(
        "seq", F.lit("followers").alias("counter"), F.col("follower_id").alias("actor_id"),
        F.when(~F.col("is_follow"), F.col("streamer_id")).alias("old_id"),
        F.when(F.col("is_follow"), F.col("streamer_id")).alias("new_id"),
        "ts", "is_follow", "follower_id", "streamer_id")


def update_followers_counter(effective: DataFrame, app_user: DataFrame) -> DataFrame:
    """Per streamer with an effective change: followers before and after."""
    net = effective.groupBy("streamer_id").agg(
        F.sum(F.when(F.col("is_follow"), 1).otherwise(-1)).alias("_net"))
    users = app_user.select(F.col("id").alias("streamer_id"), "followers")
    return users.join(net, "streamer_id").select(
        "streamer_id", F.col("followers").alias("followers_before"),
        (F.col("followers") + F.col("_net")).cast("long").alias("followers_after"))


def apply_follows(follow_user: DataFrame, app_user: DataFrame, effective: DataFrame,
                  counters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New follow_user (edges inserted and deleted) and app_user (new followers)."""
    last = latest_per_key(effective, ["follower_id", "streamer_id"], "seq", ["is_follow", "ts"])
    inserted = last.where(F.col("is_follow")).select(
        "follower_id", "streamer_id", trunc_seconds("ts").alias("begin"))
    # A pair whose last effective change is a follow had no edge just before it: drop any
    # old rows of it (none, or ones deleted earlier in the batch) and insert one fresh row.
    touched = last.select("follower_id", "streamer_id")
    edges = (follow_user.join(touched, ["follower_id", "streamer_id"], "left_anti")
             .unionByName(inserted))
    c = counters.select(F.col("streamer_id").alias("_s"), F.col("followers_after").alias("_f"))
    users = (app_user.join(c, app_user["id"] == c["_s"], "left")
             .withColumn("followers", F.coalesce("_f", "followers")).select(*app_user.columns))
    return edges, users


# Reference SQL (DuckDB dialect): each pair's previous state by lag, its first by lookup.

EFFECTIVE_FOLLOW_BASE_SQL = """
WITH c AS (SELECT DISTINCT seq, ts, kind, actor_id AS f, target_user_id AS s FROM action_log
           WHERE kind IN ('follow', 'unfollow')),
a AS (SELECT c.*, EXISTS (SELECT 1 FROM follow_user x WHERE x.follower_id = c.f AND x.streamer_id = c.s) AS initial
      FROM c WHERE s IS NOT NULL AND NOT (kind = 'follow' AND ts IS NULL)
        AND f IN (SELECT id FROM app_user) AND s IN (SELECT id FROM app_user)),
o AS (SELECT a.*, coalesce(lag(kind = 'follow') OVER (PARTITION BY f, s ORDER BY seq), initial) AS before FROM a),
e AS (SELECT * FROM o WHERE before <> (kind = 'follow'))
"""

EFFECTIVE_FOLLOW_SQL = EFFECTIVE_FOLLOW_BASE_SQL + """
SELECT seq, 'followers' AS counter, f AS actor_id, CASE WHEN kind = 'unfollow' THEN s END AS old_id,
       CASE WHEN kind = 'follow' THEN s END AS new_id FROM e
"""

UPDATE_FOLLOWERS_COUNTER_SQL = EFFECTIVE_FOLLOW_BASE_SQL + """
SELECT u.id AS streamer_id, u.followers AS followers_before,
       CAST(u.followers + sum(CASE WHEN kind = 'follow' THEN 1 ELSE -1 END) AS BIGINT) AS followers_after
FROM e JOIN app_user u ON u.id = e.s GROUP BY u.id, u.followers
"""
