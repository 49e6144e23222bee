"""Declared defaults."""

from castwise.operators.defaults import apply_defaults


def test_only_absent_columns_get_their_default(spark):
    rows = spark.createDataFrame([(1, None, 5), (2, "online", None)], "id bigint, status string, views bigint")
    filled = apply_defaults(rows, "app_user")
    assert filled.columns == ["id", "status", "views", "followers"]
    assert sorted(map(tuple, filled.collect())) == [(1, None, 5, 0), (2, "online", None, 0)]
    assert apply_defaults(rows, "category").columns == rows.columns
