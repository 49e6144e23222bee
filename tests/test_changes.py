"""Changes between snapshots, on rows written out here and on the given tables."""

import pytest

from castwise.operators.changes import changed_rows, rows_to_load, table_changes
from castwise.plans.changes import snapshot_changes
from castwise.sources import read_table, write_snapshot
from tests.helpers import rows

SCHEMA = "a bigint, b string, x string, y string"


@pytest.fixture(scope="module")
def tables(spark):
    old = [(1, "k", "same", None), (1, "m", None, "moves"), (2, "k", "twice", "t"), (2, "k", "twice", "t"), (3, "k", "one", "1"),
           (3, "k", "two", "2"), (4, "k", "gone", None), (4, "k", "gone", None), (5, "k", "old", None), (None, "k", "x", "y")]
    new = [(3, "k", "two", "2"), (3, "k", "one", "1"), (1, "k", "same", None), (1, "m", "moves", None), (2, "k", "twice", "t"),
           (5, "k", "new", None), (6, None, "added", "z"), (None, "k", "x", "z")]
    return spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)


def test_rows_of_a_key_are_compared_as_a_whole(tables):
    found = table_changes(*tables, ["a", "b"])
    assert set(map(tuple, found.collect())) == {
        (1, "m", "update"), (2, "k", "update"), (4, "k", "delete"), (5, "k", "update"), (6, None, "insert"),
        (None, "k", "update")}
    assert rows(changed_rows(*tables, found, ["a", "b"]).select("x", "y", "change")) == rows(
        tables[0].sparkSession.createDataFrame(
            [("moves", None, "update"), ("twice", "t", "update"), ("gone", None, "delete"), ("gone", None, "delete"),
             ("new", None, "update"), ("added", "z", "insert"), ("x", "z", "update")], "x string, y string, change string"))


def test_swapping_the_tables_swaps_inserts_and_deletes(tables):
    swap = {"insert": "delete", "delete": "insert", "update": "update"}
    there, back = (set(map(tuple, table_changes(*pair, ["a", "b"]).collect())) for pair in (tables, tables[::-1]))
    assert {(a, b, swap[c]) for a, b, c in there} == back
    assert table_changes(tables[0], tables[0].repartition(3), ["a", "b"]).count() == 0


def test_one_pass_finds_the_same_rows(tables):
    found = rows_to_load(*tables, ["a", "b"])
    # Both tables go through one shuffle together.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert rows(found) == rows(changed_rows(*tables, table_changes(*tables, ["a", "b"]), ["a", "b"]))


def test_snapshot_folders(spark, folder, tmp_path):
    names = ["category", "follow_user"]
    assert snapshot_changes(spark, folder, folder, names).count() == 0
    category = read_table(spark, folder, "category")
    first = category.agg({"id": "min"}).first()[0]
    write_snapshot(spark, {"category": category.where(f"id != {first}"),
                           "follow_user": read_table(spark, folder, "follow_user")}, str(tmp_path / "new"))
    assert rows(snapshot_changes(spark, folder, str(tmp_path / "new"), names)) == [("category", str(first), "delete")]
