"""Audience and discovery queries, answered for every id at once.

Each function takes the tables it reads and returns a DataFrame; the one-id forms of the
platform are these results filtered on the id. Top-1 choices use ``max_by`` aggregates,
which combine partial results before the shuffle, and top-k lists rank inside a window only
after each streamer's candidates were cut to k.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castwise.functions import fold

TOP_K = 10


def _category_sums(media: DataFrame, category: DataFrame) -> DataFrame:
    sums = media.groupBy("category_id").agg(F.sum("viewers").alias("views"))
    cat = category.select("id", "name")
    return cat.join(sums, cat["id"] == sums["category_id"], "inner").select(
        cat["id"], cat["name"], sums["views"].cast("long").alias("views"))


def category_viewers(media: DataFrame, category: DataFrame) -> DataFrame:
    """Per category with media: the sum of its media's viewer counters, ended media included."""
    return _category_sums(media, category)


def category_viewers_live_only(media: DataFrame, category: DataFrame) -> DataFrame:
    """Per category with live media: the sum of the viewer counters of its live media."""
    return _category_sums(media.where(F.col("end").isNull()), category)


def top_categories_by_viewers(media: DataFrame, category: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k categories with the highest summed viewers (ties by lower id), ranked."""
    top = category_viewers(media, category).orderBy(F.desc("views"), F.asc("id")).limit(k)
    # The window runs over the k rows left after the limit.
    rank = Window.orderBy(F.desc("views"), F.asc("id"))
    return top.select(F.row_number().over(rank).cast("int").alias("rank_no"), "id", "name", "views")


def accepted_friends(friend: DataFrame) -> DataFrame:
    """Both directions of every accepted friendship, once each."""
    pairs = F.explode(F.array(
        F.struct(F.col("sender_id").alias("user_id"), F.col("receiver_id").alias("friend_id")),
        F.struct(F.col("receiver_id").alias("user_id"), F.col("sender_id").alias("friend_id"))))
    return (friend.where(F.col("accepted") == F.lit(True))
            .select(pairs.alias("p")).select("p.user_id", "p.friend_id").distinct())


def _online_watching(app_user: DataFrame, media: DataFrame, category: DataFrame) -> DataFrame:
    """Per online user: what it watches, with the streamer's name and the category.

    Built before the friend edges are joined, so the larger edge table is joined once to a
    table with one row per user.
    """
    online = (app_user.where((fold("status") == "online") & F.col("watching_id").isNotNull())
              .select(F.col("id").alias("friend_id"), F.col("username").alias("friend_username"),
                      F.col("watching_id")))
    streamers = app_user.select(F.col("id").alias("s_id"), F.col("username").alias("watching_username"))
    cat = category.select(F.col("id").alias("c_id"), F.col("name").alias("category_name"))
    m = media.select(F.col("id").alias("live_id"), "streamer_id", "category_id")
    return (online.join(m, online["watching_id"] == m["live_id"])
            .join(streamers, F.col("streamer_id") == F.col("s_id"))
            .join(cat, F.col("category_id") == F.col("c_id"))
            .select("friend_id", "friend_username", "watching_username", "live_id",
                    "category_id", "category_name"))


def search_friends_watching(friend: DataFrame, app_user: DataFrame, media: DataFrame,
                            category: DataFrame) -> DataFrame:
    """Per user: what each online friend is watching, with streamer and category."""
    friends = accepted_friends(friend)
    watching = _online_watching(app_user, media, category)
    return friends.join(watching, "friend_id").select(
        "user_id", "friend_id", "friend_username", "watching_username", "live_id",
        "category_id", "category_name")


def friends_watching_popular(friend: DataFrame, app_user: DataFrame, media: DataFrame,
                             category: DataFrame) -> DataFrame:
    """Per user: the broadcast most of its online friends watch (ties to the lower id)."""
    rows = search_friends_watching(friend, app_user, media, category)
    per_media = rows.groupBy("user_id", "live_id").agg(
        F.countDistinct("friend_id").alias("friends"), F.first("category_id").alias("category_id"))
    best = per_media.groupBy("user_id").agg(F.max_by(
        F.struct("live_id", "friends", "category_id"),
        F.struct(F.col("friends"), -F.col("live_id"))).alias("b"))
    return best.select("user_id", "b.live_id", "b.friends", "b.category_id")


def search_top_followed_live(follow_user: DataFrame, media: DataFrame, app_user: DataFrame, k: int = TOP_K,
                             stage: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """Per follower: the k most-watched live media of the streamers it follows.

    ``stage(df, name)``, when given, stores the streamers' own top k. The join then starts from stored rows,
    which lets adaptive execution split the followers of a very popular streamer.
    """
    streamers = app_user.select(F.col("id").alias("streamer_id"),
                                F.col("username").alias("streamer_username"))
    live = (media.where(F.col("end").isNull())
            .select("streamer_id", "id", "title", "viewers")
            .join(streamers, "streamer_id"))
    # A follower's top k can only hold each streamer's own top k, so cut there first:
    # every follow edge then meets at most k candidates, however many media a streamer has.
    by_streamer = Window.partitionBy("streamer_id").orderBy(F.desc("viewers"), F.asc("id"))
    live = live.withColumn("_r", F.row_number().over(by_streamer)).where(F.col("_r") <= k).drop("_r")
    if stage is not None:
        live = stage(live, "live")
    pairs = follow_user.select(F.col("follower_id").alias("user_id"), "streamer_id").distinct()
    cand = pairs.join(live, "streamer_id")
    by_user = Window.partitionBy("user_id").orderBy(F.desc("viewers"), F.asc("id"))
    return (cand.withColumn("rank_no", F.row_number().over(by_user).cast("int"))
            .where(F.col("rank_no") <= k)
            .select("user_id", "rank_no", "streamer_username", "id", "title", "viewers"))


def _top_media_per_category(media: DataFrame, category: DataFrame) -> DataFrame:
    top = media.groupBy("category_id").agg(F.max_by(
        F.struct(F.col("id"), F.col("title"), F.col("end")),
        F.struct(F.col("viewers"), -F.col("id"))).alias("t"))
    cat = category.select(F.col("id").alias("c_id"), F.col("name").alias("category_name"))
    return top.join(cat, top["category_id"] == cat["c_id"]).select(
        "category_id", "category_name", F.col("t.id").alias("media_id"),
        F.col("t.title").alias("title"), F.col("t.end").alias("end"))


def search_top_live_by_category(media: DataFrame, category: DataFrame) -> DataFrame:
    """Per category: its most-watched media among all its media, shown only if live."""
    return (_top_media_per_category(media, category).where(F.col("end").isNull())
            .drop("end"))


def search_top_live_by_category_live_only(media: DataFrame, category: DataFrame) -> DataFrame:
    """Per category: its most-watched live media, ranking live media only."""
    return _top_media_per_category(media.where(F.col("end").isNull()), category).drop("end")


def streamer_audience(app_user: DataFrame, media: DataFrame, follow_user: DataFrame,
                      subscribe: DataFrame) -> DataFrame:
    """Per streamer with media: media, live media, live viewers, followers, subscribers."""
    live = F.col("end").isNull()
    m = media.groupBy("streamer_id").agg(
        F.count(F.lit(1)).alias("media_count"),
        F.count(F.when(live, 1)).alias("live_media"),
        F.coalesce(F.sum(F.when(live, F.col("viewers"))), F.lit(0)).cast("long").alias("live_viewers"))
    f = follow_user.groupBy("streamer_id").agg(F.countDistinct("follower_id").alias("followers"))
    s = subscribe.groupBy("streamer_id").agg(F.countDistinct("follower_id").alias("subscribers"))
    users = app_user.select(F.col("id").alias("streamer_id"), "username")
    return (m.join(users, "streamer_id").join(f, "streamer_id", "left").join(s, "streamer_id", "left")
            .select("streamer_id", "username", "media_count", "live_media", "live_viewers",
                    F.coalesce("followers", F.lit(0)).cast("long").alias("followers"),
                    F.coalesce("subscribers", F.lit(0)).cast("long").alias("subscribers")))


# Reference SQL (DuckDB dialect, tables as views under their names) stating what each
# query returns, written in a different shape from the DataFrame code; tests compare both.

CATEGORY_VIEWERS_SQL = """
SELECT c.id, c.name, CAST(SUM(m.viewers) AS BIGINT) AS views
FROM category c JOIN media m ON m.category_id = c.id
GROUP BY c.id, c.name
"""

CATEGORY_VIEWERS_LIVE_ONLY_SQL = """
SELECT c.id, c.name, CAST(SUM(m.viewers) AS BIGINT) AS views
FROM category c JOIN media m ON m.category_id = c.id
WHERE m."end" IS NULL
GROUP BY c.id, c.name
"""

TOP_CATEGORIES_BY_VIEWERS_SQL = """
SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY views DESC, id) AS INTEGER) AS rank_no, id, name, views
  FROM (SELECT c.id, c.name, CAST(SUM(m.viewers) AS BIGINT) AS views
        FROM category c JOIN media m ON m.category_id = c.id GROUP BY c.id, c.name))
WHERE rank_no <= 10
"""

ACCEPTED_FRIENDS_SQL = """
SELECT sender_id AS user_id, receiver_id AS friend_id FROM friend WHERE accepted
UNION
SELECT receiver_id, sender_id FROM friend WHERE accepted
"""

SEARCH_FRIENDS_WATCHING_SQL = """
WITH af AS (
  SELECT sender_id AS user_id, receiver_id AS friend_id FROM friend WHERE accepted
  UNION
  SELECT receiver_id, sender_id FROM friend WHERE accepted)
SELECT af.user_id, af.friend_id, f.username AS friend_username, s.username AS watching_username,
       m.id AS live_id, c.id AS category_id, c.name AS category_name
FROM af
JOIN app_user f ON f.id = af.friend_id
JOIN media m ON m.id = f.watching_id
JOIN app_user s ON s.id = m.streamer_id
JOIN category c ON c.id = m.category_id
WHERE lower(f.status) = 'online'
"""

FRIENDS_WATCHING_POPULAR_SQL = """
WITH af AS (
  SELECT sender_id AS user_id, receiver_id AS friend_id FROM friend WHERE accepted
  UNION
  SELECT receiver_id, sender_id FROM friend WHERE accepted),
w AS (
  SELECT af.user_id, af.friend_id, m.id AS live_id, m.category_id
  FROM af JOIN app_user f ON f.id = af.friend_id
  JOIN media m ON m.id = f.watching_id
  JOIN app_user s ON s.id = m.streamer_id
  JOIN category c ON c.id = m.category_id
  WHERE lower(f.status) = 'online'),
g AS (
  SELECT user_id, live_id, COUNT(DISTINCT friend_id) AS friends, MIN(category_id) AS category_id
  FROM w GROUP BY user_id, live_id)
SELECT user_id, live_id, friends, category_id FROM g
WHERE NOT EXISTS (
  SELECT 1 FROM g g2 WHERE g2.user_id = g.user_id
    AND (g2.friends > g.friends OR (g2.friends = g.friends AND g2.live_id < g.live_id)))
"""

SEARCH_TOP_FOLLOWED_LIVE_SQL = """
WITH cand AS (
  SELECT DISTINCT f.follower_id AS user_id, s.username AS streamer_username, m.id, m.title, m.viewers
  FROM follow_user f JOIN media m ON m.streamer_id = f.streamer_id
  JOIN app_user s ON s.id = m.streamer_id
  WHERE m."end" IS NULL)
SELECT * FROM (
  SELECT user_id,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY viewers DESC, id) AS INTEGER) AS rank_no,
         streamer_username, id, title, viewers
  FROM cand)
WHERE rank_no <= 10
"""

SEARCH_TOP_LIVE_BY_CATEGORY_SQL = """
SELECT c.id AS category_id, c.name AS category_name, m.id AS media_id, m.title
FROM media m JOIN category c ON c.id = m.category_id
WHERE m.id = (SELECT m2.id FROM media m2 WHERE m2.category_id = m.category_id
              ORDER BY m2.viewers DESC, m2.id LIMIT 1)
  AND m."end" IS NULL
"""

SEARCH_TOP_LIVE_BY_CATEGORY_LIVE_ONLY_SQL = """
SELECT c.id AS category_id, c.name AS category_name, m.id AS media_id, m.title
FROM media m JOIN category c ON c.id = m.category_id
WHERE m."end" IS NULL
  AND m.id = (SELECT m2.id FROM media m2 WHERE m2.category_id = m.category_id AND m2."end" IS NULL
              ORDER BY m2.viewers DESC, m2.id LIMIT 1)
"""

STREAMER_AUDIENCE_SQL = """
SELECT u.id AS streamer_id, u.username,
       (SELECT COUNT(*) FROM media m WHERE m.streamer_id = u.id) AS media_count,
       (SELECT COUNT(*) FROM media m WHERE m.streamer_id = u.id AND m."end" IS NULL) AS live_media,
       CAST((SELECT COALESCE(SUM(viewers), 0) FROM media m
             WHERE m.streamer_id = u.id AND m."end" IS NULL) AS BIGINT) AS live_viewers,
       (SELECT COUNT(DISTINCT follower_id) FROM follow_user f WHERE f.streamer_id = u.id) AS followers,
       (SELECT COUNT(DISTINCT follower_id) FROM subscribe s WHERE s.streamer_id = u.id) AS subscribers
FROM app_user u
WHERE EXISTS (SELECT 1 FROM media m WHERE m.streamer_id = u.id)
"""
