"""Removing lines that an earlier document has too.

Lines are compared by a key: white space at both ends is stripped and ASCII letters are lower-cased. The
keys of all lines are hashed, and a hash that several documents have loses its lines everywhere but in
the first of them. What is left of a text is put together again by the positions of its lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castwise.functions import join_frequent
from castwise.llm.tables import read, staged

LEAST = 10  # characters from which on a key counts
SPACE = " \t\n\x0b\f\r"


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, gone, kept = [], [], []
        for text, dropped in zip(batch.column("text"), batch.column("dropped"), strict=True):
            lines = (text.as_py() or "").split("\n")
            stays = np.ones(len(lines), bool)
            if dropped.is_valid:
                stays[dropped.values.to_numpy()] = False
            sizes.append(len(lines))
            gone.append(len(lines) - int(stays.sum()))
            kept.append("\n".join([lines[i] for i in np.flatnonzero(stays).tolist()]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
            names=["doc_id", "n_lines", "n_dropped", "kept"])


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        documents: int = 2) -> DataFrame:
    """One row per document: doc_id, n_lines before dropping, n_dropped, and ``kept``, the lines that stay.

    A line goes if its key has at least 10 characters, at least ``documents`` documents have it, and this is not
    the one of them with the smallest id. Null and empty texts have one empty line. Rows that repeat
    an id are one document to others and all give a row. Rows without an id lose nothing. Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("version"))
    line = F.translate(F.btrim("line", F.lit(SPACE)), ascii_uppercase, ascii_lowercase)
    # Two hashes of 64 bits, so that different lines never meet.
    lines = staged(texts.where("doc_id IS NOT NULL")
                   .select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("at", "line"))
                   .select("doc_id", "version", "at", line.alias("line")).where(F.char_length("line") >= LEAST)
                   .select("doc_id", "version", "at", F.xxhash64("line").alias("key"),
                           F.xxhash64(F.lit(1), "line").alias("key2")), "repeated_lines")
    shared = (lines.groupBy("key", "key2", "doc_id").count().groupBy("key", "key2")
              .agg(F.min("doc_id").alias("first"), F.sum("count").alias("copies"), F.count("*").alias("holders"))
              .where(F.col("holders") >= documents).select("key", "key2", "first", "copies"))
    gone = (join_frequent(lines, staged(shared, "repeated_lines"), ["key", "key2"], lines.count())
            .where("doc_id > first").groupBy("doc_id", "version").agg(F.collect_set("at").alias("dropped")))
    return texts.join(gone, ["doc_id", "version"], "left").select("doc_id", "text", "dropped").mapInArrow(
        _keep, "doc_id bigint, n_lines bigint, n_dropped bigint, kept string")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and digests of the documents of a folder after removing repeated lines."""
    return drop_repeated_lines(read(spark, folder, "documents", "doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


# Over the table documents.
DOCUMENTS_WITHOUT_REPEATED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents),
keys AS (
    SELECT *, translate(regexp_replace(line, '^[\\x20\\x09-\\x0D]+|[\\x20\\x09-\\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
marked AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS gone FROM keys)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
