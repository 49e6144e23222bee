"""The copy of the tables for analysts."""

from pyspark.sql import functions as F

from castwise.operators.pseudonyms import USER_IDS, new_id
from castwise.plans.pseudonyms import TABLES, pseudonymize_snapshot
from castwise.sources import read_table
from tests.helpers import duck, rows, sql_rows

ACTIVITY_SQL = """
SELECT status, views, followers, (SELECT count(*) FROM follow_user f WHERE f.streamer_id = u.id),
       (SELECT count(*) FROM media m WHERE m.streamer_id = u.id),
       (SELECT count(*) FROM chat_message c WHERE c.sender_id = u.id),
       (SELECT count(DISTINCT seq) FROM action_log a WHERE a.actor_id = u.id) FROM app_user u"""


def test_ids_are_new_and_stay_different(spark):
    ids = [*range(2000), -1, -2, 2**63 - 1, -2**63, None]
    made = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "id bigint").select(
        new_id(F.col("id"), "one")).collect()]
    other = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "id bigint").select(
        new_id(F.col("id"), "two")).collect()]
    assert len(set(made)) == len(ids) and made[-1] is None
    assert not any(a == b for a, b in zip(made[:-1], ids, strict=False)) and not set(made[:-1]) & set(other[:-1])


def test_copy_keeps_joins_and_counts_but_no_names(spark, folder, tmp_path):
    out = str(tmp_path / "copy")
    found = pseudonymize_snapshot(spark, folder, "a secret made up for the test", out)
    assert rows(found.drop("user_id")) == sql_rows(duck(folder), ACTIVITY_SQL)
    old, new = ({t: read_table(spark, f, t) for t in TABLES} for f in (folder, out))
    for name, columns in USER_IDS.items():
        assert new[name].count() == old[name].count()
        for c in columns:
            assert new[name].select(c).distinct().count() == old[name].select(c).distinct().count()
    users = new["app_user"]
    assert users.where("biography IS NOT NULL OR profile_picture IS NOT NULL OR password != ''").count() == 0
    for c in ("username", "email"):
        assert users.select(c).join(old["app_user"].select(c), c).count() == 0
        assert users.select(c).distinct().count() == users.where(F.col(c).isNotNull()).count() + (
            users.where(F.col(c).isNull()).count() > 0)
    assert rows(new["chat_message"].groupBy("text").count()) == rows(
        old["chat_message"].select(F.expr("if(text IS NULL, NULL, '')").alias("text")).groupBy("text").count())
