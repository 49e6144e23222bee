"""Cascading deletes over a snapshot.

Deleting rows removes their dependants transitively and clears references that only point
at removed rows, as the declared foreign keys say (``castwise.schema.REFERENCES``). The
cascade edges are acyclic (user and category -> media -> chat, tag links; user -> edges;
tag -> tag links), so one pass in that order suffices: the user <-> media cycle runs only
through set-null references, which are cleared once at the end.

Every step is a semi or anti join against the set of removed keys, so nothing is
collected and a hot key (a popular streamer's follows) is handled by the shuffle.
Counters of survivors are lowered for what the delete removes: a streamer's followers once
per removed follow edge, a media's viewers once per removed watcher.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castwise.functions import fold, row_key
from castwise.schema import ROW_KEY_COLUMNS

DELETABLE = ["app_user", "media", "category", "team", "tag"]
REPORT_COLUMNS = ["table_name", "row_key", "action", "column_name"]


@dataclass
class DeleteResult:
    tables: dict[str, DataFrame]  # the new snapshot
    report: DataFrame  # table_name, row_key, action, column_name


def _ids(df: DataFrame, col: str = "id") -> DataFrame:
    return df.select(F.col(col).alias("_k")).where(F.col("_k").isNotNull()).distinct()


def _in(df: DataFrame, col, keys: DataFrame) -> DataFrame:
    c = col if not isinstance(col, str) else F.col(col)
    return df.join(keys, c == keys["_k"], "left_semi")


def _not_in(df: DataFrame, col, keys: DataFrame) -> DataFrame:
    c = col if not isinstance(col, str) else F.col(col)
    return df.join(keys, c == keys["_k"], "left_anti")


def _report(df: DataFrame, table: str, action: str = "deleted", column: str | None = None) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), row_key(*ROW_KEY_COLUMNS[table]).alias("row_key"),
                     F.lit(action).alias("action"), F.lit(column).cast("string").alias("column_name"))


def cascade_delete(tables: dict[str, DataFrame], table: str, keys: DataFrame, stage=None) -> DeleteResult:
    """Delete the rows of ``table`` whose key is in ``keys`` (one column ``key``).

    Keys are ids, or tag names compared after lower-casing. Tables absent from ``tables``
    are taken as having nothing to delete. ``stage(df, name)``, when given, stores the sets
    of removed keys and what counters lose once; every table's delete reads them.
    """
    store = stage or (lambda df, name: df)
    if table not in DELETABLE:
        raise ValueError(f"cannot delete from {table}")
    t = tables
    spark = next(iter(t.values())).sparkSession
    none = spark.createDataFrame([], "_k bigint")
    if table == "tag":
        root = keys.select(fold(F.col("key").cast("string")).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    else:
        root = keys.select(F.col("key").cast("long").alias("_k")).where(F.col("_k").isNotNull()).distinct()

    def gone(name: str) -> DataFrame:
        if name != table or name not in t:
            return none if name != "tag" else spark.createDataFrame([], "_k string")
        col = fold("name") if name == "tag" else F.col("id")
        return _ids(_in(t[name], col, root).select(col.alias("_x")), "_x")

    users, cats, teams, tags = (store(gone(n), f"removed_{n}") if n == table else gone(n)
                                for n in ("app_user", "category", "team", "tag"))
    media = t["media"]
    doomed_media = store(_ids(reduce(lambda a, b: a.unionByName(b), [
        _in(media, "id", root).select("id") if table == "media" else media.select("id").limit(0),
        _in(media, "streamer_id", users).select("id"),
        _in(media, "category_id", cats).select("id")])), "removed_media")

    removed: dict[str, DataFrame] = {
        "app_user": _in(t["app_user"], "id", users),
        "media": _in(media, "id", doomed_media),
        "category": _in(t["category"], "id", cats) if "category" in t else None,
        "team": _in(t["team"], "id", teams) if "team" in t else None,
        "tag": _in(t["tag"], fold("name"), tags) if "tag" in t else None,
    }
    edge_rules = {
        "follow_user": [("follower_id", users), ("streamer_id", users)],
        "subscribe": [("follower_id", users), ("streamer_id", users)],
        "friend": [("sender_id", users), ("receiver_id", users)],
        "chat_message": [("sender_id", users), ("media_id", doomed_media)],
        "attach_media": [("media_id", doomed_media), (fold("tag_name"), tags)],
        "attach_category": [("category_id", cats), (fold("tag_name"), tags)],
    }
    survivors: dict[str, DataFrame] = {}
    for name in ["app_user", "media", "category", "team", "tag"]:
        if name not in t:
            continue
        col = fold("name") if name == "tag" else F.col("id")
        keyset = {"app_user": users, "media": doomed_media, "category": cats, "team": teams, "tag": tags}[name]
        survivors[name] = _not_in(t[name], col, keyset)
    for name, rules in edge_rules.items():
        if name not in t:
            continue
        gone_rows = reduce(lambda a, b: a.unionByName(b), [_in(t[name], c, k) for c, k in rules])
        removed[name] = gone_rows
        keep = t[name]
        for c, k in rules:
            keep = _not_in(keep, c, k)
        survivors[name] = keep

    # Survivors' counters: followers once per removed follow edge, viewers once per removed watcher.
    # Stored, they are known to be small, so the tables need not be shuffled for them.
    lost_edges = store(removed["follow_user"].select("follower_id", "streamer_id").distinct()
                       .groupBy(F.col("streamer_id").alias("_s")).agg(F.count(F.lit(1)).alias("_lost")), "lost_edges")
    lost_watchers = store(removed["app_user"].where(F.col("watching_id").isNotNull())
                          .groupBy(F.col("watching_id").alias("_m")).agg(F.count(F.lit(1)).alias("_lost")), "lost_watchers")

    u = survivors["app_user"]
    u = (u.join(lost_edges, u["id"] == lost_edges["_s"], "left")
         .withColumn("followers", F.col("followers") - F.coalesce("_lost", F.lit(0))).drop("_s", "_lost"))
    set_null = []
    for col, keyset in [("streaming_id", doomed_media), ("watching_id", doomed_media), ("team_id", teams)]:
        hit = keyset.select(F.col("_k").alias(f"_hit_{col}"))
        u = u.join(hit, u[col] == hit[f"_hit_{col}"], "left")
        set_null.append((col, F.col(f"_hit_{col}").isNotNull()))
    u = u.withColumn("_cleared", F.array_compact(F.array(*[F.when(h, F.lit(c)) for c, h in set_null])))
    for col, h in set_null:
        u = u.withColumn(col, F.when(h, F.lit(None).cast("long")).otherwise(F.col(col)))
    u = u.drop(*[f"_hit_{c}" for c, _ in set_null])
    cleared = u.select("id", F.explode("_cleared").alias("column_name"))
    survivors["app_user"] = u.drop("_cleared").select(*t["app_user"].columns)

    m = survivors["media"]
    survivors["media"] = (m.join(lost_watchers, m["id"] == lost_watchers["_m"], "left")
                          .withColumn("viewers", F.col("viewers") - F.coalesce("_lost", F.lit(0)))
                          .select(*media.columns))

    reports = [_report(df, name) for name, df in removed.items() if df is not None]
    reports.append(cleared.select(F.lit("app_user").alias("table_name"), row_key("id").alias("row_key"),
                                  F.lit("set_null").alias("action"), "column_name"))
    report = reduce(lambda a, b: a.unionByName(b), reports).distinct()
    new_tables = dict(t)
    new_tables.update(survivors)
    return DeleteResult(new_tables, report)


def deleted_accounts(action_log: DataFrame) -> DataFrame:
    """Keys for account deletion: distinct actors of delete commands."""
    return (action_log.where(F.col("kind") == "delete_user")
            .select(F.col("actor_id").alias("key")).distinct())


# Reference SQL (DuckDB dialect) of the delete report. ``{users}``, ``{media}``,
# ``{categories}``, ``{teams}`` and ``{tags}`` are queries of the directly deleted keys.
CASCADE_REPORT_SQL_TEMPLATE = """
WITH du AS (SELECT id FROM app_user WHERE id IN ({users})),
dc AS (SELECT id FROM category WHERE id IN ({categories})),
dt AS (SELECT id FROM team WHERE id IN ({teams})),
dg AS (SELECT name FROM tag WHERE lower(name) IN (SELECT lower(k) FROM ({tags}) x(k))),
dm AS (SELECT id FROM media WHERE id IN ({media}) OR streamer_id IN (SELECT id FROM du)
       OR category_id IN (SELECT id FROM dc))
SELECT 'app_user' AS table_name, CAST(id AS VARCHAR) AS row_key, 'deleted' AS action, NULL AS column_name FROM du
UNION SELECT 'media', CAST(id AS VARCHAR), 'deleted', NULL FROM dm
UNION SELECT 'category', CAST(id AS VARCHAR), 'deleted', NULL FROM dc
UNION SELECT 'team', CAST(id AS VARCHAR), 'deleted', NULL FROM dt
UNION SELECT 'tag', name, 'deleted', NULL FROM dg
UNION SELECT 'follow_user', concat_ws('|', follower_id, streamer_id), 'deleted', NULL FROM follow_user
  WHERE follower_id IN (SELECT id FROM du) OR streamer_id IN (SELECT id FROM du)
UNION SELECT 'subscribe', concat_ws('|', follower_id, streamer_id), 'deleted', NULL FROM subscribe
  WHERE follower_id IN (SELECT id FROM du) OR streamer_id IN (SELECT id FROM du)
UNION SELECT 'friend', concat_ws('|', sender_id, receiver_id), 'deleted', NULL FROM friend
  WHERE sender_id IN (SELECT id FROM du) OR receiver_id IN (SELECT id FROM du)
UNION SELECT 'chat_message', CAST(id AS VARCHAR), 'deleted', NULL FROM chat_message
  WHERE sender_id IN (SELECT id FROM du) OR media_id IN (SELECT id FROM dm)
UNION SELECT 'attach_media', concat_ws('|', tag_name, media_id), 'deleted', NULL FROM attach_media
  WHERE media_id IN (SELECT id FROM dm) OR lower(tag_name) IN (SELECT lower(name) FROM dg)
UNION SELECT 'attach_category', concat_ws('|', tag_name, category_id), 'deleted', NULL FROM attach_category
  WHERE category_id IN (SELECT id FROM dc) OR lower(tag_name) IN (SELECT lower(name) FROM dg)
UNION SELECT 'app_user', CAST(id AS VARCHAR), 'set_null', 'streaming_id' FROM app_user
  WHERE id NOT IN (SELECT id FROM du) AND streaming_id IN (SELECT id FROM dm)
UNION SELECT 'app_user', CAST(id AS VARCHAR), 'set_null', 'watching_id' FROM app_user
  WHERE id NOT IN (SELECT id FROM du) AND watching_id IN (SELECT id FROM dm)
UNION SELECT 'app_user', CAST(id AS VARCHAR), 'set_null', 'team_id' FROM app_user
  WHERE id NOT IN (SELECT id FROM du) AND team_id IN (SELECT id FROM dt)
"""

_NO_IDS = "SELECT CAST(NULL AS BIGINT) WHERE false"
_NO_TAGS = "SELECT CAST(NULL AS VARCHAR) WHERE false"

DELETE_ACCOUNTS_SQL = CASCADE_REPORT_SQL_TEMPLATE.format(
    users="SELECT actor_id FROM action_log WHERE kind = 'delete_user'",
    media=_NO_IDS, categories=_NO_IDS, teams=_NO_IDS, tags=_NO_TAGS)


def cascade_report_sql(table: str, keys_sql: str) -> str:
    """The reference report SQL for deleting the keys that ``keys_sql`` selects from ``table``."""
    args = {"users": _NO_IDS, "media": _NO_IDS, "categories": _NO_IDS, "teams": _NO_IDS, "tags": _NO_TAGS}
    slot = {"app_user": "users", "media": "media", "category": "categories", "team": "teams", "tag": "tags"}[table]
    args[slot] = keys_sql
    return CASCADE_REPORT_SQL_TEMPLATE.format(**args)
