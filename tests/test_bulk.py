"""Bulk inserts of small hand-built tables, and of whole folders. The hand-built rows are made up for the test."""

import datetime as dt

from castwise.operators.bulk import bulk_insert
from castwise.operators.constraints import validate
from castwise.plans.bulk import initial_load, insert_into
from castwise.schema import SNAPSHOT_TABLES, TABLES
from castwise.session import new_run_dir
from castwise.sources import load_tables

T0 = dt.datetime(2026, 3, 1)


def _tables(spark, **rows):
    return {t: spark.createDataFrame(rows.get(t, []), TABLES[t]) for t in SNAPSHOT_TABLES}


def _user(i, name, watching=None, status="online"):
    return (i, name, f"{i}@example.test", "pw", None, None, status, 0, 0, None, watching, None)


def _media(i, streamer):
    return (i, f"f{i}", None if i == 23 else "t", T0, None, False, 0, 0, None, None, streamer, 1)


def test_each_fault_gives_its_own_rejects(spark):
    stored = _tables(spark, app_user=[_user(1, "ada")], category=[(1, "Chess")])
    new = _tables(
        spark,
        app_user=[_user(2, "ADA"), _user(3, "bo", watching=21), _user(4, "Bo"), _user(5, "cy", watching=22),
                  _user(6, "di", status="asleep")],
        media=[_media(21, 1), _media(22, 6), _media(23, 1)],
        tag=[("Fun",)],
        attach_media=[("fun", 21), ("FUN", 21), ("fun", 22), ("dull", 21)])
    run = new_run_dir(spark, "test")
    got = {tuple(r) for r in insert_into(spark, stored, new, run).collect()}
    assert got == {
        ("app_user", "unique", "username", "2", True),
        ("app_user", "unique", "username", "4", True),
        ("app_user", "enum", "status", "6", True),
        ("media", "foreign_key", "streamer_id", "22", True),
        ("media", "not_null", "title", "23", True),
        ("app_user", "foreign_key", "watching_id", "5", False),
        ("attach_media", "primary_key", "tag_name,media_id", "fun|21", True),
        ("attach_media", "foreign_key", "media_id", "fun|22", True),
        ("attach_media", "foreign_key", "tag_name", "dull|21", True),
    }
    after = load_tables(spark, run, SNAPSHOT_TABLES)
    assert {(r.id, r.watching_id) for r in after["app_user"].collect()} == {(1, None), (3, 21), (5, None)}
    assert [r.id for r in after["media"].collect()] == [21]
    assert after["attach_media"].count() == 1
    refused = load_tables(spark, f"{run}/rejected", SNAPSHOT_TABLES)
    assert sorted(r.id for r in refused["app_user"].collect()) == [2, 4, 6]
    assert refused["attach_media"].count() == 3


def test_loaded_tables_keep_all_rules_and_no_row_is_lost(spark, folder, monkeypatch):
    runs = []
    monkeypatch.setattr("castwise.plans.bulk.new_run_dir", lambda s, job: runs.append(new_run_dir(s, job)) or runs[-1])
    assert initial_load(spark, folder).count()
    loaded = load_tables(spark, runs[0], SNAPSHOT_TABLES)
    assert validate(loaded).count() == 0
    refused, given = load_tables(spark, f"{runs[0]}/rejected", SNAPSHOT_TABLES), load_tables(spark, folder, SNAPSHOT_TABLES)
    for t in SNAPSHOT_TABLES:
        assert loaded[t].count() + refused[t].count() == given[t].count()


def test_whole_rows_are_staged_once(spark):
    staged = {}
    empty = {t: spark.createDataFrame([], TABLES[t]) for t in SNAPSHOT_TABLES}
    bulk_insert(empty, empty, lambda df, name: staged.setdefault(name, spark.createDataFrame([], df.schema)))
    assert [name for name, df in staged.items() if "password" in df.columns] == ["new_app_user"]
    assert [name for name, df in staged.items() if "text" in df.columns] == ["new_chat_message"]
