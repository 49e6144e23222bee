"""How many users are active, per day and over the days before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPANS = {"daily": 1, "weekly": 7, "monthly": 30}


def active_users(action_log: DataFrame, app_user: DataFrame) -> DataFrame:
    """day, daily, weekly and monthly: different users active that day, in the 7 and in the 30 days that end with it.

    Any command but a heartbeat makes its actor active on the day of its time. Commands without a time or by
    unknown users don't count. Days without active users have no row.

    An active day counts for the days after it until the user is active again or the span is over. So each
    active day of a user raises a count once and lowers it once, and the counts are running sums over days.
    """
    days = (action_log.where("kind != 'heartbeat' AND ts IS NOT NULL")
            .select(F.col("actor_id").alias("id"), F.to_date("ts").alias("day")).distinct()
            .join(app_user.select("id"), "id", "left_semi"))
    following = F.lead("day").over(Window.partitionBy("id").orderBy("day"))
    spans = days.withColumn("next", following).select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("span"), F.col("day").alias("from"),
                 F.least(F.date_add("day", size), F.col("next")).alias("until"))
        for name, size in SPANS.items()])).alias("s")).select("s.*")
    steps = spans.select("span", F.explode(F.array(
        F.struct(F.col("from").alias("day"), F.lit(1).alias("step")),
        F.struct(F.col("until").alias("day"), F.lit(-1).alias("step")))).alias("e")).select("span", "e.*")
    # One row per day from here on.
    changes = steps.groupBy("day").pivot("span", list(SPANS)).agg(F.sum("step"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("day", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in SPANS]
                          ).where("daily > 0")


# Reference SQL (DuckDB dialect).

ACTIVE_USERS_SQL = """
WITH active AS (SELECT DISTINCT actor_id, ts::DATE AS day FROM action_log
                WHERE kind <> 'heartbeat' AND ts IS NOT NULL AND actor_id IN (SELECT id FROM app_user)),
days AS (SELECT DISTINCT day FROM active)
SELECT day, (SELECT count(DISTINCT actor_id) FROM active a WHERE a.day = d.day) AS daily,
       (SELECT count(DISTINCT actor_id) FROM active a WHERE a.day BETWEEN d.day - 6 AND d.day) AS weekly,
       (SELECT count(DISTINCT actor_id) FROM active a WHERE a.day BETWEEN d.day - 29 AND d.day) AS monthly
FROM days d
"""
