"""Jobs for the read queries: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castwise.operators import reads, search
from castwise.session import new_run_dir
from castwise.sources import read_table, write_table


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def category_viewers(spark: SparkSession, folder: str) -> DataFrame:
    return reads.category_viewers(*_tables(spark, folder, "media", "category"))


def category_viewers_live_only(spark: SparkSession, folder: str) -> DataFrame:
    return reads.category_viewers_live_only(*_tables(spark, folder, "media", "category"))


def top_categories_by_viewers(spark: SparkSession, folder: str) -> DataFrame:
    return reads.top_categories_by_viewers(*_tables(spark, folder, "media", "category"))


def accepted_friends(spark: SparkSession, folder: str) -> DataFrame:
    return reads.accepted_friends(*_tables(spark, folder, "friend"))


def search_friends_watching(spark: SparkSession, folder: str) -> DataFrame:
    return reads.search_friends_watching(
        *_tables(spark, folder, "friend", "app_user", "media", "category"))


def friends_watching_popular(spark: SparkSession, folder: str) -> DataFrame:
    return reads.friends_watching_popular(
        *_tables(spark, folder, "friend", "app_user", "media", "category"))


def search_top_followed_live(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "search_top_followed_live")
    return reads.search_top_followed_live(*_tables(spark, folder, "follow_user", "media", "app_user"),
                                          stage=lambda df, name: write_table(df, run, name))


def search_top_live_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reads.search_top_live_by_category(*_tables(spark, folder, "media", "category"))


def search_top_live_by_category_live_only(spark: SparkSession, folder: str) -> DataFrame:
    return reads.search_top_live_by_category_live_only(*_tables(spark, folder, "media", "category"))


def streamer_audience(spark: SparkSession, folder: str) -> DataFrame:
    return reads.streamer_audience(
        *_tables(spark, folder, "app_user", "media", "follow_user", "subscribe"))


def search_media(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "search_media")
    return search.search_media(*_tables(spark, folder, "action_log", "media", "attach_media"),
                               stage=lambda df, name: write_table(df, run, name))


def search_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "search_hit_counts")
    return search.search_hit_counts(*_tables(spark, folder, "action_log", "media", "attach_media"),
                                    stage=lambda df, name: write_table(df, run, name))
