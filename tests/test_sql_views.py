from pyspark.sql import functions as F

from castwise.operators import reads, search
from castwise.plans.sql import register_views, sql_views
from castwise.schema import TABLES
from castwise.sources import load_tables
from tests.helpers import rows


def test_views_and_one_id_functions_agree_with_all_ids_results(spark, folder):
    tables = load_tables(spark, folder, list(TABLES))
    register_views(spark, tables)
    cv = reads.category_viewers(tables["media"], tables["category"])
    some = [r[0] for r in cv.select("id").limit(3).collect()]
    for cid in some:
        got = rows(spark.sql("SELECT * FROM category_viewers_for(:id)", args={"id": cid}))
        assert got == rows(cv.where(F.col("id") == cid))
    all_words = [r[0] for r in search.search_words(tables["action_log"]).collect()]
    special = [w for w in all_words if any(ch in w for ch in "\\%_")]
    words = special[:4] + [w for w in all_words if w not in special][:3]
    sm = search.search_media(tables["action_log"], tables["media"], tables["attach_media"])
    for w in words:
        got = rows(spark.sql("SELECT * FROM search_media_for(:w)", args={"w": w}))
        assert got == rows(sm.where(F.col("word") == w).select("id", "title")), w
    tf = reads.search_top_followed_live(tables["follow_user"], tables["media"], tables["app_user"])
    uid = tf.select("user_id").first()[0]
    got = spark.sql("SELECT id FROM search_top_followed_live_for(:u) ORDER BY rank_no", args={"u": uid}).collect()
    want = tf.where(F.col("user_id") == uid).orderBy("rank_no").select("id").collect()
    assert got == want


def test_friend_functions_agree_with_all_ids_results(spark, folder):
    register_views(spark, load_tables(spark, folder, list(TABLES)))
    for view, function in (("accepted_friends", "accepted_friends_of"),
                           ("search_friends_watching", "search_friends_watching_for")):
        all_ids = spark.table(view)
        user = all_ids.agg(F.min("user_id")).first()[0]
        got = spark.sql(f"SELECT * FROM {function}(:u)", args={"u": user})
        want = all_ids.where(F.col("user_id") == user).select(*got.columns)
        assert want.count() > 0 and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
        assert spark.sql(f"SELECT * FROM {function}(:u)", args={"u": -1}).count() == 0


def test_parameter_named_like_a_column_still_filters(spark, folder):
    register_views(spark, load_tables(spark, folder, list(TABLES)))
    total = spark.sql("SELECT count(*) FROM category_viewers").first()[0]
    one = spark.sql("SELECT count(*) FROM category_viewers_for(:category_id)", args={"category_id": -1}).first()[0]
    assert total > 0 and one == 0


def test_sql_views_counts_every_view(spark, folder):
    out = dict(rows(sql_views(spark, folder)))
    assert set(TABLES) <= set(out)
    assert out["app_user"] == spark.read.parquet(f"{folder}/app_user.parquet").count()
