"""Removing repeated lines, on rows written out here and on corpus tables."""

import os

import pytest

from castwise.llm.repeated_lines import (DOCUMENTS_WITHOUT_REPEATED_LINES_SQL, documents_without_repeated_lines,
                                         drop_repeated_lines)
from tests.helpers import assert_same, duck

SCHEMA = "doc_id bigint, text string, kept string, line string"


def kept(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, drop_repeated_lines(docs, **options).collect()), key=str)


def test_only_the_first_document_keeps_a_line(spark):
    line = "Shared by all of them"
    assert kept(spark, [
        (1, f"a\n{line}\n{line}\n"), (2, f"b\n \t{line.upper()} \r\n{line}\nc"), (3, line), (4, "short\na"), (5, "short"),
        (6, None), (7, ""), (8, "ÉÉÉÉÉÉÉÉÉÉ"), (9, "éééééééééé"), (10, "\n\n"), (None, f"{line}\nd"), (None, None),
    ]) == sorted([
        (1, 4, 0, f"a\n{line}\n{line}\n"), (2, 4, 2, "b\nc"), (3, 1, 1, ""), (4, 2, 0, "short\na"), (5, 1, 0, "short"),
        (6, 1, 0, ""), (7, 1, 0, ""), (8, 1, 0, "ÉÉÉÉÉÉÉÉÉÉ"), (9, 1, 0, "éééééééééé"), (10, 3, 0, "\n\n"),
        (None, 2, 0, f"{line}\nd"), (None, 1, 0, "")], key=str)


def test_rows_that_repeat_an_id_are_one_document(spark):
    assert kept(spark, [(1, "only in document one"), (1, "x\nonly in document one"), (2, "y\nonly in document two"),
                        (2, "y\nonly in document two"), (2, "only in document one\ny")]) == [
        (1, 1, 0, "only in document one"), (1, 2, 0, "x\nonly in document one"), (2, 2, 0, "y\nonly in document two"),
        (2, 2, 0, "y\nonly in document two"), (2, 2, 1, "y")]


def test_threshold_and_long_texts(spark):
    long = "\n".join(f"line number {i}" for i in range(50_000))
    rows = [(1, long), (2, long + "\nline number 7 "), (3, "line number 7")]
    assert [(r[0], r[1], r[2]) for r in kept(spark, rows)] == [(1, 50_000, 0), (2, 50_001, 50_001), (3, 1, 1)]
    assert [(r[0], r[2]) for r in kept(spark, rows, documents=3)] == [(1, 0), (2, 2), (3, 1)]
    assert kept(spark, []) == []


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_tables(spark, data_root, name):
    folder = os.path.join(data_root, name)
    assert_same(documents_without_repeated_lines(spark, folder), duck(folder, ["documents"]),
                DOCUMENTS_WITHOUT_REPEATED_LINES_SQL)
