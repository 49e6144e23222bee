"""Exact deduplication by sorting content.

Texts are normalised (each run of ``[\\x20\\x09-\\x0D]`` becomes one space; null is empty) and sorted
over the whole cluster, so equal texts become neighbours. Each partition then compares neighbours
in full. The range splitters are sampled from a short prefix, a hash and the id, never from whole
texts, and because the id is part of the order, copies of one text may span many partitions;
such runs are joined by a summary with one row per run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castwise.llm.tables import read, staged

# Bytes of a text that the sampled splitters carry.
SPLITTER_CHARS = 48


def normalised(text: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbours in a sorted partition, and the rows within a run."""
    run = (TaskContext.get().partitionId() << 32) - 1
    at, last, digest = 0, None, ""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column("_text")
        same = [last is not None and texts[0].as_py() == last]
        same += pc.equal(texts[1:], texts[:-1]).to_pylist()
        runs, places, digests = [], [], []
        for i, equal in enumerate(same):
            if equal:
                at += 1
            else:
                run, at = run + 1, 0
                digest = hashlib.sha256(texts[i].as_py().encode()).hexdigest()
            runs.append(run)
            places.append(at)
            digests.append(digest)
        last = texts[-1].as_py()
        yield pa.RecordBatch.from_arrays(
            [batch.column("_row"), batch.column("_id"), pa.array(runs, pa.int64()),
             pa.array(places, pa.int64()), pa.array(digests, pa.string())],
            names=["_row", "_id", "_run", "_place", "_digest"])


def sorted_runs(docs: DataFrame, id_col: str, text_col: str, row: Column) -> DataFrame:
    """``row`` of every document with its id, run, place in the run, and text digest."""
    text = docs.select(row.alias("_row"), F.col(id_col).cast("long").alias("_id"),
                       normalised(text_col).alias("_text"))
    keyed = text.select("*", F.substring("_text", 1, SPLITTER_CHARS).alias("_start"),
                        F.xxhash64("_text").alias("_hash"))
    by_id = F.col("_id").asc_nulls_last()
    ordered = (keyed.repartitionByRange("_start", "_hash", by_id)
               .sortWithinPartitions("_start", "_hash", "_text", by_id)
               .select("_row", "_id", "_text"))
    kind = keyed.schema["_row"].dataType.simpleString()
    return ordered.mapInArrow(
        _mark_runs, f"_row {kind}, _id bigint, _run bigint, _place bigint, _digest string")


def _groups(runs: DataFrame) -> DataFrame:
    """Per run: the run whose first row stays, that row's id, and the size of the whole group."""
    first = F.min(F.struct(F.col("_id").isNull().alias("no_id"), F.col("_id"), F.col("_run")))
    one = runs.groupBy("_run", "_digest").agg(first.alias("_first"), F.count("*").alias("_n"))
    whole = one.groupBy("_digest").agg(F.min("_first").alias("_keep"), F.sum("_n").alias("_size"))
    return (one.join(whole, "_digest")
            .select("_run", F.col("_keep._run").alias("_keep_run"),
                    F.col("_keep._id").alias("keep_id"), F.col("_size").alias("group_size")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest id stays; rows without an id come last, and of
    repeated rows with one id a single one stays. Null texts equal empty ones. Other columns are
    ignored. An empty table gives an empty result.
    """
    runs = staged(sorted_runs(docs, id_col, text_col, F.lit(True)), "exact_duplicates")
    return (runs.join(_groups(runs), "_run")
            .select(F.col("_id").alias("doc_id"), "keep_id", "group_size",
                    ((F.col("_run") == F.col("_keep_run")) & (F.col("_place") == 0)).alias("kept"),
                    F.col("_digest").alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; rules as in ``exact_duplicates``."""
    runs = sorted_runs(docs, id_col, text_col, F.struct(*[F.col(f"`{c}`") for c in docs.columns]))
    heads = staged(runs.where("_place = 0"), "drop_exact_duplicates")
    # Only a run cut by a partition boundary can repeat an earlier one, so this table has fewer
    # rows than the sort has partitions and is safe to broadcast.
    repeats = _groups(heads).where("_run != _keep_run").select("_run")
    return heads.join(F.broadcast(repeats), "_run", "left_anti").select("_row.*")


def documents_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents of a folder."""
    return exact_duplicates(read(spark, folder, "documents", "doc_id", "text"))
