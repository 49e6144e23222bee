"""Expose a snapshot and its read queries to SQL users by name.

Tables and the all-ids query results become temporary views under their own names; the
platform's one-id forms become SQL table functions whose parameters carry a ``p_`` prefix,
so a parameter can never be mistaken for a column of the same name (``category_id``
would otherwise resolve to the column and silently match every row). Call them with named
arguments bound by Spark, never spliced into the text:

    spark.sql("SELECT * FROM category_viewers_for(:id)", args={"id": 6})
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castwise.operators import reads, search
from castwise.schema import TABLES
from castwise.session import new_run_dir
from castwise.sources import load_tables, write_table

# Each takes the tables and a function that stores a part of the query.
QUERY_VIEWS = {
    "category_viewers": lambda t, stage: reads.category_viewers(t["media"], t["category"]),
    "accepted_friends": lambda t, stage: reads.accepted_friends(t["friend"]),
    "search_friends_watching": lambda t, stage: reads.search_friends_watching(
        t["friend"], t["app_user"], t["media"], t["category"]),
    "search_media": lambda t, stage: search.search_media(
        t["action_log"], t["media"], t["attach_media"], stage),
    "search_top_followed_live": lambda t, stage: reads.search_top_followed_live(
        t["follow_user"], t["media"], t["app_user"]),
    "search_top_live_by_category": lambda t, stage: reads.search_top_live_by_category(t["media"], t["category"]),
}

# Table functions of the one-id forms. Bodies read the views registered above.
FUNCTIONS = {
    "category_viewers_for": """
        (p_category_id BIGINT) RETURNS TABLE (id BIGINT, name STRING, views BIGINT)
        RETURN SELECT id, name, views FROM category_viewers WHERE id = p_category_id""",
    "accepted_friends_of": """
        (p_user_id BIGINT) RETURNS TABLE (friend_id BIGINT)
        RETURN SELECT friend_id FROM accepted_friends WHERE user_id = p_user_id""",
    "search_friends_watching_for": """
        (p_user_id BIGINT) RETURNS TABLE (friend_username STRING, watching_username STRING,
            live_id BIGINT, category_id BIGINT, category_name STRING)
        RETURN SELECT friend_username, watching_username, live_id, category_id, category_name
        FROM search_friends_watching WHERE user_id = p_user_id""",
    "search_media_for": r"""
        (p_word STRING) RETURNS TABLE (id BIGINT, title STRING)
        RETURN SELECT m.id, m.title FROM media m
        LEFT JOIN (SELECT DISTINCT media_id FROM attach_media
                   WHERE lower(tag_name) = lower(p_word)) t ON t.media_id = m.id
        WHERE (m.`end` IS NULL OR m.published)
          AND (lower(m.title) LIKE concat('%', regexp_replace(lower(p_word),
                 '(?s)(\\\\[%_\\\\])|\\\\(.)|(\\\\)$', '$1$2$3$3'), '%')
               OR t.media_id IS NOT NULL)""",
    "search_top_followed_live_for": """
        (p_user_id BIGINT) RETURNS TABLE (rank_no INT, streamer_username STRING, id BIGINT,
            title STRING, viewers BIGINT)
        RETURN SELECT rank_no, streamer_username, id, title, viewers
        FROM search_top_followed_live WHERE user_id = p_user_id""",
}


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Register tables, query views and table functions; return the view names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    run = new_run_dir(spark, "sql_views")
    for name, build in QUERY_VIEWS.items():
        build(tables, lambda df, part: write_table(df, run, part)).createOrReplaceTempView(name)
    for name, body in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(tables) + list(QUERY_VIEWS)


def sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register everything for the folder's tables; return rows per registered view, by SQL."""
    names = register_views(spark, load_tables(spark, folder, list(TABLES)))
    counts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}") for n in names]
    return reduce(lambda a, b: a.unionByName(b), counts).select(
        "view_name", F.col("row_count").cast("long").alias("row_count"))
