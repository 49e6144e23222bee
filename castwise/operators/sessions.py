"""Viewing sessions: who watched which broadcast, from when until when.

Commands count in the order of their time, then seq. Lookups to a user's previous command and to the next
end of a broadcast go through ``carry_forward`` by the hour, so a hot broadcast is split among tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castwise.functions import carry_forward
from castwise.operators.actions import known_ids, with_flag

AT = "struct<ts:timestamp_ntz,seq:bigint>"


def _hour(ts: Column) -> Column:
    """Hours since 1970; -1 for states from before the log."""
    return F.coalesce(F.datediff(F.to_date(ts), F.lit("1970-01-01")) * 24 + F.hour(ts), F.lit(-1))


def viewing_sessions(action_log: DataFrame, app_user: DataFrame, media: DataFrame,
                     stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """One row per session: user_id, media_id, seq, started_at, ended_at.

    A session ends when its user watches something else or nothing, the broadcast ends, or the account is
    deleted. Sessions from before the log have no seq and no start, open ones no end. Commands without a time or by
    unknown users, watches of unknown media and ends that do not say whether to publish are skipped.
    ``stage`` writes an intermediate table and reads it back.
    """
    acts = (action_log.where(F.col("kind").isin("watch", "end_live", "delete_user") & F.col("ts").isNotNull())
            .select(F.struct("ts", "seq").alias("at"), "kind", "actor_id", "media_id", "publish").distinct())
    ends = acts.where("kind = 'end_live' AND publish IS NOT NULL AND media_id IS NOT NULL").select("media_id", "at")
    deleted = acts.where("kind = 'delete_user'").groupBy(F.col("actor_id").alias("user_id")).agg(
        F.min("at").alias("deleted"))
    watches = (acts.where("kind = 'watch'").select(F.col("actor_id").alias("user_id"), "media_id", "at")
               .join(app_user.select(F.col("id").alias("user_id")), "user_id").join(deleted, "user_id", "left")
               .where("deleted IS NULL OR at < deleted"))
    watches = with_flag(watches, "media_id", known_ids(media), "_known").where("media_id IS NULL OR _known")

    nothing = F.lit(None).cast(AT)
    timeline = stage(watches.select("user_id", "media_id", "at", "deleted", nothing.alias("ended")).union(
        ends.select(F.lit(None).cast("long"), "media_id", "at", nothing, "at")), "timeline")
    watches = carry_forward(timeline, ["media_id"], "at", "ended", "next_end", ranges=_hour(F.col("at.ts")),
                            backward=True).where("user_id IS NOT NULL")
    before = (app_user.select(F.col("id").alias("user_id"), F.col("watching_id").alias("media_id"))
              .join(media.select(F.col("id").alias("media_id")), "media_id")
              .join(ends.groupBy("media_id").agg(F.min("at").alias("next_end")), "media_id", "left")
              .join(deleted, "user_id", "left"))
    columns = ["user_id", "media_id", "at", "deleted", "next_end"]
    states = stage(watches.select(*columns).union(before.withColumn("at", F.struct(
        F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit(None).cast("long").alias("seq"))).select(*columns))
        .withColumn("state", F.struct("media_id", "next_end")), "states")

    states = carry_forward(states, ["user_id"], "at", "state", "last", ranges=_hour(F.col("at.ts")))
    same = F.expr("last.media_id = media_id AND (last.next_end IS NULL OR last.next_end > at)")
    turns = stage(states.where(F.col("media_id").isNull() | ~F.coalesce(same, F.lit(False))).select(*columns), "turns")
    turns = carry_forward(turns, ["user_id"], "at", "at", "next_turn", ranges=_hour(F.col("at.ts")), backward=True)
    return turns.where("media_id IS NOT NULL").select(
        "user_id", "media_id", F.col("at.seq").alias("seq"), F.col("at.ts").alias("started_at"),
        F.least("next_end", "next_turn", "deleted")["ts"].alias("ended_at"))


def _seconds(start: str, end: str) -> Column:
    """Seconds between two zone-less times, with fractions."""
    between = f"({end} - {start})"
    return F.expr(f"extract(DAY FROM {between}) * 86400 + extract(HOUR FROM {between}) * 3600 "
                  f"+ extract(MINUTE FROM {between}) * 60 + extract(SECOND FROM {between})")


def _timed(sessions: DataFrame, action_log: DataFrame) -> DataFrame:
    """media_id, user_id, start and end of each session, and whether it is over.

    Sessions without start or end count from the first or to the last time in the log.
    """
    span = action_log.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    # The span is one row.
    return sessions.crossJoin(F.broadcast(span)).select(
        "media_id", "user_id", F.coalesce("started_at", "first_ts").alias("start"),
        F.coalesce("ended_at", "last_ts").alias("end"), F.col("ended_at").isNotNull().alias("over"))


def daily_audience(sessions: DataFrame, action_log: DataFrame, media: DataFrame) -> DataFrame:
    """Per streamer and day with some watch time: streamer_id, day, watch_seconds and viewers.

    A session over midnight counts on each day for its part. Long sessions are not cut into days: each adds its first
    and last part, and a step up and down for the whole days between. Users count likewise from the first day
    of a session that no earlier session of theirs with the streamer reached. Only the sums per streamer and day are
    spread out over the days.
    """
    owner = media.select(F.col("id").alias("media_id"), "streamer_id")
    timed = (_timed(sessions, action_log).where("start < end").join(owner, "media_id")
             .select("streamer_id", "user_id", "start", "end", F.to_date("start").alias("first"),
                     F.to_date(F.expr("end - INTERVAL '0.000001' SECOND")).alias("last")))

    def step(day: Column | str, seconds: Column | None = None, whole: int = 0, viewers: int = 0) -> Column:
        return F.struct((F.col(day) if isinstance(day, str) else day).alias("day"),
                        (F.lit(0) if seconds is None else seconds).cast("decimal(18,6)").alias("seconds"),
                        F.lit(whole).alias("whole"), F.lit(viewers).alias("viewers"))

    def summed(rows: DataFrame, steps: Column) -> DataFrame:
        return rows.select("streamer_id", F.explode(steps).alias("s")).groupBy("streamer_id", "s.day").agg(
            *[F.sum(f"s.{c}").alias(c) for c in ("seconds", "whole", "viewers")])

    after_first = F.date_add("first", 1)
    times = summed(timed.withColumn("midnight", after_first.cast("timestamp_ntz"))
                   .withColumn("last_midnight", F.col("last").cast("timestamp_ntz")),
                   F.when(F.col("first") == F.col("last"), F.array(step("first", _seconds("start", "end"))))
                   .otherwise(F.array(step("first", _seconds("start", "midnight")), step(after_first, whole=1),
                                      step("last", _seconds("last_midnight", "end"), whole=-1))))
    earlier = Window.partitionBy("streamer_id", "user_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    stays = (timed.groupBy("streamer_id", "user_id", "first").agg(F.max("last").alias("last"))
             .withColumn("first", F.greatest("first", F.date_add(F.max("last").over(earlier), 1))).where("first <= last"))
    users = summed(stays, F.array(step("first", viewers=1), step(F.date_add("last", 1), viewers=-1)))

    days = times.union(users).groupBy("streamer_id", "day").agg(
        *[F.sum(c).alias(c) for c in ("seconds", "whole", "viewers")])
    by_day = Window.partitionBy("streamer_id").orderBy("day")
    days = days.select("streamer_id", "day", "seconds", F.sum("whole").over(by_day).alias("whole"),
                       F.sum("viewers").over(by_day).alias("viewers"), F.lead("day").over(by_day).alias("next"))
    return (days.where("viewers > 0")
            .withColumn("on", F.explode(F.sequence("day", F.date_sub("next", 1))))
            .select("streamer_id", F.col("on").alias("day"),
                    (F.when(F.col("on") == F.col("day"), F.col("seconds")).otherwise(0) + F.col("whole") * 86400)
                    .cast("double").alias("watch_seconds"), "viewers"))


def broadcast_audience(sessions: DataFrame, action_log: DataFrame) -> DataFrame:
    """Per watched media: viewers, watch_seconds, and peak_viewers with the first time they were reached, peak_at."""
    timed = _timed(sessions, action_log)
    watched = (timed.withColumn("s", _seconds("start", "end")).groupBy("media_id", "user_id").agg(F.sum("s").alias("s"))
               .groupBy("media_id").agg(F.count("*").alias("viewers"), F.sum("s").cast("double").alias("watch_seconds")))

    steps = timed.select("media_id", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("end").alias("at"), F.when(F.col("over"), -1).otherwise(0).alias("step")))).alias("e"))
    steps = (steps.select("media_id", "e.at", "e.step").groupBy("media_id", "at").agg(F.sum("step").alias("step"))
             .withColumn("hour", _hour(F.col("at"))))
    inside = Window.partitionBy("media_id", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    hours = (steps.withColumn("level", F.sum("step").over(inside)).groupBy("media_id", "hour")
             .agg(F.sum("step").alias("step"), F.min(F.struct((-F.col("level")).alias("below"), "at")).alias("top")))
    earlier = Window.partitionBy("media_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    level = F.col("top.below") - F.coalesce(F.sum("step").over(earlier), F.lit(0))
    peaks = (hours.select("media_id", F.struct(level.alias("below"), F.col("top.at").alias("at")).alias("top"))
             .groupBy("media_id").agg(F.min("top").alias("top")))
    return watched.join(peaks, "media_id").select(
        "media_id", "viewers", "watch_seconds", (-F.col("top.below")).alias("peak_viewers"),
        F.when(F.col("top.below") < 0, F.col("top.at")).alias("peak_at"))
