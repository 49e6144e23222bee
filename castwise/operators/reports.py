"""What happened to each streamer on each day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIGURES = ["watch_seconds", "viewers", "messages", "followers_gained", "followers_lost"]


def streamer_daily_report(watched: DataFrame, decisions: DataFrame, follow_changes: DataFrame,
                          media: DataFrame) -> DataFrame:
    """streamer_id, day, watch_seconds, viewers, messages, followers_gained and followers_lost.

    ``watched`` has watch_seconds and viewers per streamer and day; ``decisions`` the decided chat attempts;
    ``follow_changes`` the follows and unfollows that changed something. An unfollow without a time is on no day.
    Days without any figure above zero have no row. Each source is summed up by itself first.
    """
    owner = media.select(F.col("id").alias("media_id"), "streamer_id")
    written = (decisions.where("allowed").groupBy("media_id", F.to_date("ts").alias("day")).agg(F.count("*").alias("messages"))
               .join(owner, "media_id").select("streamer_id", "day", "messages"))
    followed = (follow_changes.where("ts IS NOT NULL").groupBy("streamer_id", F.to_date("ts").alias("day"))
                .agg(F.count_if("is_follow").alias("followers_gained"), F.count_if(~F.col("is_follow")).alias("followers_lost")))
    figures = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), [watched, written, followed])
    return figures.groupBy("streamer_id", "day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in FIGURES])


# Reference SQL (DuckDB dialect), over a table ``session`` of viewing sessions, ``decision`` of chat decisions
# and ``follow_change`` of the follows and unfollows that changed something.

STREAMER_DAILY_REPORT_SQL = """
WITH log AS (SELECT min(ts) AS first_ts, max(ts) AS last_ts FROM action_log),
timed AS (SELECT m.streamer_id, user_id, coalesce(started_at, first_ts) AS a, coalesce(ended_at, last_ts) AS b
          FROM session s JOIN media m ON m.id = s.media_id, log),
day AS (SELECT CAST(unnest(generate_series(date_trunc('day', first_ts), last_ts, INTERVAL 1 DAY)) AS DATE) AS day FROM log),
fact AS (
  SELECT streamer_id, day, user_id, epoch_us(least(b, day + INTERVAL 1 DAY)) - epoch_us(greatest(a, day)) AS us,
         0 AS message, 0 AS gained, 0 AS lost
  FROM timed JOIN day ON a < day + INTERVAL 1 DAY AND b > day AND a < b
  UNION ALL SELECT m.streamer_id, CAST(l.ts AS DATE), NULL, 0, 1, 0, 0
  FROM decision d JOIN (SELECT DISTINCT seq, ts FROM action_log) l ON l.seq = d.seq JOIN media m ON m.id = d.media_id
  WHERE d.allowed
  UNION ALL SELECT coalesce(new_id, old_id), CAST(l.ts AS DATE), NULL, 0, 0, (new_id IS NOT NULL)::INT, (new_id IS NULL)::INT
  FROM follow_change c JOIN (SELECT DISTINCT seq, ts FROM action_log WHERE ts IS NOT NULL) l ON l.seq = c.seq)
SELECT streamer_id, day, sum(us) / 1e6 AS watch_seconds, count(DISTINCT user_id) AS viewers, sum(message) AS messages,
       sum(gained) AS followers_gained, sum(lost) AS followers_lost
FROM fact GROUP BY 1, 2
"""
