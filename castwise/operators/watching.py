"""Watching: applying watch commands and ending broadcasts, keeping media viewers in step.

A watch change moves a user from its old media to a new one: the old loses a viewer and
the new gains one, null sides skipped, nothing when old equals new (nulls compared as
values), no clamping at zero. Ending a broadcast detaches all its watchers and lowers its
counter by their number rather than setting it to zero, so drift elsewhere is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castwise.functions import carry_forward, latest_per_key, trunc_seconds
from castwise.operators.actions import commands, known_ids, with_flag


def applied_watch_changes(action_log: DataFrame, app_user: DataFrame, media: DataFrame) -> DataFrame:
    """Watch commands that apply: seq, actor_id, new_id, and the actor's stored watching_id.

    Skipped: actors that are not users, and a non-null media that does not exist.
    """
    changes = commands(action_log, "watch", columns=["seq", "actor_id", F.col("media_id").alias("new_id")])
    users = app_user.select(F.col("id").alias("actor_id"), F.col("watching_id").alias("stored_id"))
    changes = changes.join(users, "actor_id")
    changes = with_flag(changes, "new_id", known_ids(media), "_media_ok")
    return changes.where(F.col("new_id").isNull() | F.col("_media_ok")).drop("_media_ok")


def effective_watch_changes(applied: DataFrame) -> DataFrame:
    """Changes with an effect: seq, counter, actor_id, old_id, new_id.

    old_id is the actor's previous change (or its stored value before its first one),
    found by a skew-safe carry-forward over the actor's changes in seq order.
    """
    c = applied.withColumn("_v", F.struct(F.col("new_id").alias("v")))
    c = carry_forward(c, ["actor_id"], "seq", "_v", "_prev")
    c = c.withColumn("old_id", F.when(F.col("_prev").isNull(), F.col("stored_id"))
                     .otherwise(F.col("_prev.v")))
    return (c.where(~F.col("old_id").eqNullSafe(F.col("new_id")))
            .select("seq", F.lit("viewers").alias("counter"), "actor_id", "old_id", "new_id"))


def deltas(effective: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """-1 per old_id and +1 per new_id: (counter, *keep, id, delta)."""
    moves = F.explode(F.array(
        F.struct(F.col("old_id").alias("id"), F.lit(-1).alias("delta")),
        F.struct(F.col("new_id").alias("id"), F.lit(1).alias("delta"))))
    extra = keep or []
    return effective.select("counter", *extra, moves.alias("m")).select(
        "counter", *extra, "m.id", "m.delta").where(F.col("id").isNotNull())


def update_watching_counter(effective: DataFrame, media: DataFrame) -> DataFrame:
    """Per existing media touched by a change: viewers before and after."""
    net = deltas(effective).groupBy("id").agg(F.sum("delta").alias("_net"))
    return media.select("id", "viewers").join(net, "id").select(
        F.col("id").alias("media_id"), F.col("viewers").alias("viewers_before"),
        (F.col("viewers") + F.col("_net")).cast("long").alias("viewers_after"))


def final_watching(applied: DataFrame) -> DataFrame:
    """Per actor with applied changes: its stored and its final watching_id."""
    return latest_per_key(applied, ["actor_id"], "seq", ["new_id", "stored_id"])


def watching_after_changes(applied: DataFrame) -> DataFrame:
    """Users whose final watching_id differs from the stored one."""
    f = final_watching(applied)
    return f.where(~F.col("new_id").eqNullSafe(F.col("stored_id"))).select(
        F.col("actor_id").alias("id"), F.col("stored_id").alias("watching_before"),
        F.col("new_id").alias("watching_after"))


def apply_watching(app_user: DataFrame, media: DataFrame, applied: DataFrame,
                   counters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New app_user (final watching_id) and media (new viewers) tables."""
    f = final_watching(applied).select(F.col("actor_id").alias("_a"), F.col("new_id").alias("_w"))
    users = (app_user.join(f, app_user["id"] == f["_a"], "left")
             .withColumn("watching_id", F.when(F.col("_a").isNotNull(), F.col("_w"))
                         .otherwise(F.col("watching_id")))
             .select(*app_user.columns))
    c = counters.select(F.col("media_id").alias("_m"), F.col("viewers_after").alias("_v"))
    new_media = (media.join(c, media["id"] == c["_m"], "left")
                 .withColumn("viewers", F.coalesce("_v", "viewers")).select(*media.columns))
    return users, new_media


def valid_end_commands(action_log: DataFrame, media: DataFrame, copies: bool = True) -> DataFrame:
    """End commands that apply: seq, media_id, end (ts to the second), published."""
    cmds = (commands(action_log, "end_live", columns=["seq", "ts", "media_id", "publish"], copies=copies)
            .where(F.col("ts").isNotNull() & F.col("publish").isNotNull()))
    cmds = cmds.join(media.select(F.col("id").alias("media_id")), "media_id")
    return cmds.select("seq", "media_id", trunc_seconds("ts").alias("end"),
                       F.col("publish").alias("published"))


def end_commands(action_log: DataFrame, media: DataFrame) -> DataFrame:
    """Per media: its last applicable end command (media_id, end, published)."""
    return latest_per_key(valid_end_commands(action_log, media), ["media_id"], "seq", ["end", "published"])


def watchers_per_media(app_user: DataFrame) -> DataFrame:
    """Users per watched media; partial counts are combined before the shuffle."""
    return (app_user.where(F.col("watching_id").isNotNull())
            .groupBy(F.col("watching_id").alias("media_id")).agg(F.count(F.lit(1)).alias("detached")))


def end_live(ended: DataFrame, media: DataFrame, app_user: DataFrame) -> DataFrame:
    """Per ended media: end, published, detached watchers and the new viewer counter."""
    w = watchers_per_media(app_user)
    return (ended.join(media.select(F.col("id").alias("media_id"), "viewers"), "media_id")
            .join(w, "media_id", "left")
            .select("media_id", "end", "published",
                    F.coalesce("detached", F.lit(0)).cast("long").alias("detached"),
                    (F.col("viewers") - F.coalesce("detached", F.lit(0))).cast("long").alias("viewers")))


def apply_end_live(result: DataFrame, media: DataFrame, app_user: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New media and app_user tables after ending broadcasts."""
    r = result.select(F.col("media_id").alias("_m"), F.col("end").alias("_e"),
                      F.col("published").alias("_p"), F.col("viewers").alias("_v"))
    hit = F.col("_m").isNotNull()
    new_media = (media.join(r, media["id"] == r["_m"], "left")
                 .withColumn("end", F.when(hit, F.col("_e")).otherwise(F.col("end")))
                 .withColumn("published", F.when(hit, F.col("_p")).otherwise(F.col("published")))
                 .withColumn("viewers", F.when(hit, F.col("_v")).otherwise(F.col("viewers")))
                 .select(*media.columns))
    ended_ids = r.select(F.col("_m").alias("_d"))
    users = (app_user.join(ended_ids, app_user["watching_id"] == ended_ids["_d"], "left")
             .withColumn("watching_id", F.when(F.col("_d").isNotNull(), F.lit(None).cast("long"))
                         .otherwise(F.col("watching_id")))
             .select(*app_user.columns))
    return new_media, users


# Reference SQL (DuckDB dialect): previous values by lag over each actor's changes.

APPLIED_WATCH_SQL = """
WITH c AS (SELECT DISTINCT seq, actor_id, media_id AS new_id FROM action_log WHERE kind = 'watch'),
a AS (SELECT c.*, u.watching_id AS stored FROM c JOIN app_user u ON u.id = c.actor_id
      WHERE c.new_id IS NULL OR c.new_id IN (SELECT id FROM media)),
o AS (SELECT a.*, CASE WHEN row_number() OVER w = 1 THEN stored ELSE lag(new_id) OVER w END AS old_id
      FROM a WINDOW w AS (PARTITION BY actor_id ORDER BY seq))
"""

EFFECTIVE_WATCH_SQL = APPLIED_WATCH_SQL + """
SELECT seq, 'viewers' AS counter, actor_id, old_id, new_id FROM o WHERE old_id IS DISTINCT FROM new_id
"""

UPDATE_WATCHING_COUNTER_SQL = APPLIED_WATCH_SQL + """
, e AS (SELECT * FROM o WHERE old_id IS DISTINCT FROM new_id),
d AS (SELECT old_id AS id, -1 AS delta FROM e WHERE old_id IS NOT NULL
      UNION ALL SELECT new_id, 1 FROM e WHERE new_id IS NOT NULL)
SELECT m.id AS media_id, m.viewers AS viewers_before, CAST(m.viewers + sum(d.delta) AS BIGINT) AS viewers_after
FROM d JOIN media m ON m.id = d.id GROUP BY m.id, m.viewers
"""

WATCHING_AFTER_CHANGES_SQL = APPLIED_WATCH_SQL + """
, l AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY actor_id ORDER BY seq DESC) = 1)
SELECT actor_id AS id, stored AS watching_before, new_id AS watching_after FROM l
WHERE stored IS DISTINCT FROM new_id
"""

END_LIVE_SQL = """
WITH c AS (SELECT DISTINCT seq, ts, media_id, publish FROM action_log
           WHERE kind = 'end_live' AND ts IS NOT NULL AND publish IS NOT NULL
             AND media_id IN (SELECT id FROM media))
SELECT c.media_id, date_trunc('second', c.ts) AS "end", c.publish AS published,
       (SELECT count(*) FROM app_user u WHERE u.watching_id = c.media_id) AS detached,
       m.viewers - (SELECT count(*) FROM app_user u WHERE u.watching_id = c.media_id) AS viewers
FROM c JOIN media m ON m.id = c.media_id
WHERE NOT EXISTS (SELECT 1 FROM c c2 WHERE c2.media_id = c.media_id AND c2.seq > c.seq)
"""

# Viewers per category after the watch commands: category sums over media whose viewers
# are replaced by their after-values.
STREAM_CATEGORY_VIEWERS_SQL = (
    "WITH u AS (" + UPDATE_WATCHING_COUNTER_SQL + """)
SELECT c.id, c.name, CAST(SUM(coalesce(u.viewers_after, m.viewers)) AS BIGINT) AS views
FROM category c JOIN media m ON m.category_id = c.id LEFT JOIN u ON u.media_id = m.id
GROUP BY c.id, c.name""")
