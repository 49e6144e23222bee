"""The action log: one command per seq, and the commands no job can apply."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castwise.schema import ACTION_KINDS


def dedupe_actions(action_log: DataFrame) -> DataFrame:
    """One row per seq. Rows sharing a seq are identical redelivered copies.

    Because copies are identical, whole-row ``distinct`` keeps exactly one per seq; it plans
    as a hash aggregate with map-side combining, where deduplicating by seq alone would
    sort the whole log to pick a row per key.
    """
    return action_log.distinct()


def commands(action_log: DataFrame, *kinds: str, columns: Sequence[str | Column] = ("*",),
             copies: bool = True) -> DataFrame:
    """The distinct commands of the given kinds, with the given columns (``seq`` among them).

    Rows and columns are chosen first, so less is shuffled. Nothing is, if the log has no ``copies`` any more.
    """
    chosen = action_log.where(F.col("kind").isin(*kinds)).select(*columns)
    return dedupe_actions(chosen) if copies else chosen


def known_ids(table: DataFrame, column: str = "id", alias: str = "_known") -> DataFrame:
    """Non-null ids of a table with a true flag column, for left-join lookups.

    The ids must be unique. No ``distinct`` makes them so, because adaptive execution splits the hot
    keys of a join only if both sides come straight from a shuffle.
    """
    return (table.where(F.col(column).isNotNull()).select(F.col(column).alias(f"{alias}_id"))
            .withColumn(alias, F.lit(True)))


def with_flag(df: DataFrame, key: str, ids: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[key]`` is one of ``ids``."""
    look = ids.withColumnsRenamed({ids.columns[0]: f"{flag}_k", ids.columns[1]: flag})
    return (df.join(look, df[key] == look[f"{flag}_k"], "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop(f"{flag}_k"))


# Fields each command kind needs.
REQUIRED_FIELDS = {
    "chat": ["media_id", "text"],
    "friend_request": ["target_user_id"],
    "follow": ["target_user_id"],
    "unfollow": ["target_user_id"],
    "end_live": ["media_id", "publish"],
    "search": ["text"],
}

# Kinds whose effect depends on when they happened.
TIMED_KINDS = ["chat", "follow", "end_live"]


def quarantine_actions(action_log: DataFrame, app_user: DataFrame) -> DataFrame:
    """Distinct commands no job can apply, with all columns and the first failing reason."""
    acts = dedupe_actions(action_log.where(F.col("kind") != "heartbeat"))
    acts = with_flag(acts, "actor_id", known_ids(app_user), "_actor_known")
    missing = None
    for kind, fields in REQUIRED_FIELDS.items():
        any_null = reduce(lambda a, b: a | b, [F.col(f).isNull() for f in fields])
        cond = (F.col("kind") == kind) & any_null
        missing = cond if missing is None else missing | cond
    reason = (F.when(~F.col("kind").isin(*ACTION_KINDS), "unknown_kind")
              .when(~F.col("_actor_known"), "unknown_actor")
              .when(F.col("ts").isNull() & F.col("kind").isin(*TIMED_KINDS), "no_time")
              .when(missing, "missing_field"))
    return (acts.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .drop("_actor_known"))


# Reference SQL (DuckDB dialect) of what the jobs return.

DEDUPE_ACTIONS_SQL = "SELECT DISTINCT * FROM action_log"

QUARANTINE_ACTIONS_SQL = """
SELECT seq, kind, reason FROM (
  SELECT seq, kind, CASE
    WHEN kind NOT IN ('chat', 'watch', 'friend_request', 'search', 'follow', 'unfollow',
                      'end_live', 'delete_user', 'heartbeat') THEN 'unknown_kind'
    WHEN actor_id NOT IN (SELECT id FROM app_user WHERE id IS NOT NULL) THEN 'unknown_actor'
    WHEN ts IS NULL AND kind IN ('chat', 'follow', 'end_live') THEN 'no_time'
    WHEN (kind = 'chat' AND (media_id IS NULL OR text IS NULL))
      OR (kind IN ('friend_request', 'follow', 'unfollow') AND target_user_id IS NULL)
      OR (kind = 'end_live' AND (media_id IS NULL OR publish IS NULL))
      OR (kind = 'search' AND text IS NULL) THEN 'missing_field'
    END AS reason
  FROM (SELECT DISTINCT * FROM action_log) WHERE kind <> 'heartbeat')
WHERE reason IS NOT NULL
"""
