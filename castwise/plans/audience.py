"""Jobs on viewing sessions and on what audiences have in common: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castwise.operators import activity, chat, follows, reports, sessions, similar, suggestions, watching
from castwise.session import new_run_dir
from castwise.sources import read_table, write_table


def viewing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Who watched which broadcast, from when until when."""
    run = new_run_dir(spark, "viewing_sessions")
    return sessions.viewing_sessions(*[read_table(spark, folder, t) for t in ("action_log", "app_user", "media")],
                                     stage=lambda df, name: write_table(df, run, name))


def broadcast_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Viewers, watch time and peak of every broadcast."""
    found = write_table(viewing_sessions(spark, folder), new_run_dir(spark, "broadcast_audience"), "sessions")
    return sessions.broadcast_audience(found, read_table(spark, folder, "action_log"))


def _similar(spark: SparkSession, folder: str, job: str) -> tuple[DataFrame, DataFrame, str]:
    run = new_run_dir(spark, job)
    audience = write_table(similar.audiences(read_table(spark, folder, "follow_user")), run, "audiences")
    return audience, similar.similar_streamers(audience, lambda df, name: write_table(df, run, name)), run


def similar_streamers(spark: SparkSession, folder: str) -> DataFrame:
    """For every streamer, those whose followers overlap most with theirs."""
    return _similar(spark, folder, "similar_streamers")[1]


def recommend_streamers(spark: SparkSession, folder: str) -> DataFrame:
    """For every follower, streamers like those it follows."""
    audience, found, run = _similar(spark, folder, "recommend_streamers")
    return similar.recommend_streamers(audience, write_table(found, run, "similar"))


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Different users active per day, week and month."""
    return activity.active_users(*[read_table(spark, folder, t) for t in ("action_log", "app_user")])


def suggest_friends(spark: SparkSession, folder: str) -> DataFrame:
    """For every user, people who share friends with them and whom they have not asked yet."""
    run = new_run_dir(spark, "suggest_friends")
    return suggestions.suggest_friends(*[read_table(spark, folder, t) for t in ("friend", "app_user")],
                                       stage=lambda df, name: write_table(df, run, name))


def streamer_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Watch time, viewers, messages and followers gained and lost, per streamer and day."""
    log, users, media, followed, subscribed = [
        read_table(spark, folder, t) for t in ("action_log", "app_user", "media", "follow_user", "subscribe")]
    run = new_run_dir(spark, "streamer_daily_report")
    changes = write_table(follows.effective_follow_changes(follows.applied_follow_changes(log, users, followed)),
                          run, "follow_changes")
    decisions = chat.decide_in_order(chat.chat_attempts(log), watching.valid_end_commands(log, media), changes, media,
                                     followed, subscribed, users)
    watched = write_table(viewing_sessions(spark, folder), run, "sessions")
    return reports.streamer_daily_report(sessions.daily_audience(watched, log, media), decisions, changes, media)
