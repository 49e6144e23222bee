"""The two stored counters: media viewers and app_user followers.

``effective_changes`` is the common currency: one row per applied change that moves a
counter, with the id losing one (old_id) and the id gaining one (new_id). Batch jobs,
streams and reconciliation all agree on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castwise.functions import latest_per_key
from castwise.operators import follows, watching

CHANGE_COLUMNS = ["seq", "counter", "actor_id", "old_id", "new_id"]
COUNTERS = ["viewers", "followers"]


def effective_changes(action_log: DataFrame, app_user: DataFrame, media: DataFrame,
                      follow_user: DataFrame) -> DataFrame:
    w = watching.effective_watch_changes(
        watching.applied_watch_changes(action_log, app_user, media))
    f = follows.effective_follow_changes(
        follows.applied_follow_changes(action_log, app_user, follow_user))
    return w.select(*CHANGE_COLUMNS).unionByName(f.select(*CHANGE_COLUMNS))


def stored_counters(app_user: DataFrame, media: DataFrame) -> DataFrame:
    """Both stored counters as one table: counter, id, stored."""
    return media.select(F.lit("viewers").alias("counter"), "id", F.col("viewers").alias("stored")).unionByName(
        app_user.select(F.lit("followers").alias("counter"), "id", F.col("followers").alias("stored")))


# A move says what a command means against the stored tables if no later one follows: which id loses
# one (old_id) and which gains one (new_id). Its key is an account (watch) or a pair (follow).
MOVE_KEY = ["counter", "key_a", "key_b"]


def watch_moves(applied: DataFrame) -> DataFrame:
    return applied.select(F.lit("viewers").alias("counter"), F.col("actor_id").alias("key_a"),
                          F.lit(None).cast("long").alias("key_b"), "seq", F.col("stored_id").alias("old_id"), "new_id")


def follow_moves(applied: DataFrame) -> DataFrame:
    return applied.select(F.lit("followers").alias("counter"), F.col("follower_id").alias("key_a"),
                          F.col("streamer_id").alias("key_b"), "seq",
                          F.when(F.col("initial") & ~F.col("is_follow"), F.col("streamer_id")).alias("old_id"),
                          F.when(~F.col("initial") & F.col("is_follow"), F.col("streamer_id")).alias("new_id"))


def last_moves(moves: DataFrame) -> DataFrame:
    """The move of highest seq per key."""
    return latest_per_key(moves, MOVE_KEY, "seq", ["seq", "old_id", "new_id"])


def touched_ids(moves: DataFrame) -> DataFrame:
    """Ids whose counter a command moved at some time, even if it moved back later."""
    return (watching.deltas(moves.where(~F.col("old_id").eqNullSafe(F.col("new_id"))))
            .select("counter", "id").distinct())


def counter_changes(before: DataFrame, after: DataFrame, moves: DataFrame) -> DataFrame:
    """counter, id and delta: what new moves change, where ``before`` and ``after`` are the last moves per key
    without and with them. Ids that a command moved have a row even if the delta is 0."""
    lost, won = (watching.deltas(last).select("counter", "id", (F.col("delta") * sign).alias("delta"),
                                              F.lit(False).alias("_touched"))
                 for last, sign in ((before, -1), (after, 1)))
    touched = touched_ids(moves).select("counter", "id", F.lit(0).alias("delta"), F.lit(True).alias("_touched"))
    return (lost.union(won).union(touched).groupBy("counter", "id")
            .agg(F.sum("delta").alias("delta"), F.max("_touched").alias("_touched"))
            .where(F.col("_touched") | (F.col("delta") != 0)).drop("_touched"))


def changed_counters(held: DataFrame, changes: DataFrame, stored: DataFrame) -> DataFrame:
    """counter, id and value: ``held`` with the changes applied. Ids not held yet start from their stored value;
    those that don't exist are left out."""
    key = ["counter", "id"]
    known = held.join(changes, key, "left").select(
        *key, (F.col("value") + F.coalesce("delta", F.lit(0))).cast("long").alias("value"))
    new = changes.join(held, key, "left_anti").join(stored, key)
    return known.union(new.select(*key, (F.col("stored") + F.col("delta")).cast("long").alias("value")))


def actual_viewers(app_user: DataFrame) -> DataFrame:
    return (app_user.where(F.col("watching_id").isNotNull())
            .groupBy(F.col("watching_id").alias("id")).agg(F.count(F.lit(1)).alias("actual")))


def actual_followers(follow_user: DataFrame) -> DataFrame:
    return follow_user.groupBy(F.col("streamer_id").alias("id")).agg(
        F.countDistinct("follower_id").alias("actual"))


def reconcile_counters(app_user: DataFrame, media: DataFrame, follow_user: DataFrame) -> DataFrame:
    """Every stored counter that differs from a recount of the base rows."""
    def drift(table: DataFrame, column: str, actual: DataFrame, counter: str) -> DataFrame:
        return (table.select("id", F.col(column).alias("stored")).join(actual, "id", "left")
                .select(F.lit(counter).alias("counter"), "id", "stored",
                        F.coalesce("actual", F.lit(0)).cast("long").alias("actual"))
                .where(~F.col("stored").eqNullSafe(F.col("actual"))))
    return drift(media, "viewers", actual_viewers(app_user), "viewers").unionByName(
        drift(app_user, "followers", actual_followers(follow_user), "followers"))


def counter_drift_summary(drift: DataFrame) -> DataFrame:
    """Per counter kind, both always present: drifting ids, absolute and net drift."""
    d = F.col("stored") - F.col("actual")
    sums = drift.groupBy("counter").agg(
        F.count(F.lit(1)).alias("drifting"), F.sum(F.abs(d)).alias("abs_drift"), F.sum(d).alias("net_drift"))
    kinds = drift.sparkSession.createDataFrame([(c,) for c in COUNTERS], "counter string")
    return kinds.join(F.broadcast(sums), "counter", "left").select(
        "counter", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                     for c in ["drifting", "abs_drift", "net_drift"]])


# Reference SQL (DuckDB dialect).

EFFECTIVE_CHANGES_SQL = (
    "SELECT * FROM (" + watching.EFFECTIVE_WATCH_SQL + ") UNION ALL SELECT * FROM ("
    + follows.EFFECTIVE_FOLLOW_SQL + ")")

RECONCILE_COUNTERS_SQL = """
SELECT * FROM (
  SELECT 'viewers' AS counter, m.id, m.viewers AS stored,
         (SELECT count(*) FROM app_user u WHERE u.watching_id = m.id) AS actual FROM media m
  UNION ALL
  SELECT 'followers', u.id, u.followers,
         (SELECT count(DISTINCT follower_id) FROM follow_user f WHERE f.streamer_id = u.id) FROM app_user u)
WHERE stored IS DISTINCT FROM actual
"""

COUNTER_DRIFT_SUMMARY_SQL = f"""
SELECT k.counter, count(r.id) AS drifting, CAST(coalesce(sum(abs(r.stored - r.actual)), 0) AS BIGINT) AS abs_drift,
       CAST(coalesce(sum(r.stored - r.actual), 0) AS BIGINT) AS net_drift
FROM (VALUES ('viewers'), ('followers')) k(counter) LEFT JOIN ({RECONCILE_COUNTERS_SQL}) r ON r.counter = k.counter
GROUP BY k.counter
"""

# Counters after all watch, follow and unfollow commands: the batch jobs' after-values.
STREAM_COUNTERS_SQL = (
    "SELECT 'viewers' AS counter, media_id AS id, viewers_after AS value FROM ("
    + watching.UPDATE_WATCHING_COUNTER_SQL + ") UNION ALL "
    "SELECT 'followers', streamer_id, followers_after FROM (" + follows.UPDATE_FOLLOWERS_COUNTER_SQL + ")")
