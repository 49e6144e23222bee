"""Passages of many words that several documents share, by sparse suffix arrays.

Only suffixes that start at an anchor (see ``anchors``) which several documents have are kept: about one in
twenty words, and at least one in every passage of ``LEAST`` words. They are sorted over the whole
cluster, once by the words from the anchor on and once by those before it, read backwards, and each is
compared with its neighbours. A match is extended to the right and to the left of the anchor, and counts
if it has ``LEAST`` words. Long passages have many anchors; their matches overlap and are merged.
Where neighbours can't rule out that a further document shares more, all windows are compared by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castwise.llm.anchors import each_text, shared_anchors
from castwise.llm.tables import read, staged
from castwise.llm.words import Words, shingle_hashes, split_words, text_blocks

LEAST = 50
GRAM = 8
# Bytes that stand for a word in a suffix. A passage ends a word too late about once in four billion times.
WORD = 4
TOGETHER = 20_000  # suffixes that are compared at once


def _packed(sequences: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The first words of each row, as bytes."""
    data = sequences[np.arange(sequences.shape[1]) < sizes[:, None]]
    ends = np.r_[0, np.cumsum(sizes)].astype(np.int32) * WORD
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows of words, filled up with zeros, and how many each has."""
    sizes = pc.binary_length(column).to_numpy() // WORD
    out = np.zeros((len(column), LEAST), np.uint32)
    out[np.arange(LEAST) < sizes[:, None]] = np.frombuffer(b"".join(column.to_pylist()), np.uint32)
    return out, sizes


def _suffixes(words: Words, anchors: np.ndarray) -> list:
    """Each anchor with its place, the words from there on, and those before it from right to left."""
    grams = shingle_hashes(words.hashes, GRAM) | np.uint64(1)
    at = np.flatnonzero(np.isin(grams, anchors[anchors != 0]))
    count, edge = len(words.hashes), np.zeros(LEAST, np.uint32)
    around = sliding_window_view(np.r_[edge, (words.hashes >> np.uint64(32)).astype(np.uint32), edge], LEAST)
    return [grams[at].view(np.int64), at, _packed(around[at + LEAST], np.minimum(LEAST, count - at)),
            _packed(around[at][:, ::-1], np.minimum(LEAST, at))]


def compare(docs: np.ndarray, places: np.ndarray, first: pa.Array, second: pa.Array, backwards: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
    """Passages that sorted suffixes share with a neighbour, as (doc, first word, end), and the reach of each suffix.

    The neighbours of a suffix are the nearest ones of another document on either side. Its reach is the
    most words from its start that any other document shares; ``LEAST`` if a neighbour may be outside these rows.
    """
    rows = np.arange(len(docs))
    (ahead, n_ahead), (behind, n_behind) = _unpacked(first), _unpacked(second)
    new = np.flatnonzero(np.r_[True, (docs[1:] != docs[:-1]) | (backwards[1:] != backwards[:-1])][:len(docs)])
    run = np.searchsorted(new, rows, side="right")
    reach, found = np.zeros(len(docs), np.int64), []

    def common(words: np.ndarray, sizes: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        differ = np.column_stack([words[i] != words[j], np.ones(len(i), bool)])
        return np.minimum(differ.argmax(1), np.minimum(sizes[i], sizes[j]))

    for other in (new[run - 1] - 1, np.r_[new, len(docs)][run]):
        outside = (other < 0) | (other == len(docs))
        reach[outside] = LEAST
        i = rows[~outside]
        i = i[backwards[i] == backwards[other[i]]]
        j = other[i]
        right, left = common(ahead, n_ahead, i, j), common(behind, n_behind, i, j)
        reach[i] = np.maximum(reach[i], right)
        left, right = np.where(backwards[i], right, left), np.where(backwards[i], left, right)
        long = left + right >= LEAST
        # Side by side, each of the two meets the other in its own turn.
        for k, kept in ((i, long), (j, long & (abs(i - j) > 1))):
            found.append(np.column_stack([docs[k], places[k] - left, places[k] + right])[kept])
    return np.concatenate(found), reach


_COMPARED = {"doc_id": "bigint", "start": "bigint", "end": "bigint", "edge": "bigint", "backwards": "boolean",
             "first": "binary", "second": "binary", "anchor": "bigint", "reach": "bigint"}
_KINDS = {"bigint": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}


def _compared(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return compare(rows["doc_id"].to_numpy(), rows["start"].to_numpy(), rows["first"], rows["second"],
                   rows["backwards"].to_numpy(zero_copy_only=False))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches within a sorted partition, the reach of each suffix, and the first and last suffix for the
    partitions beside it."""
    part, head, last = TaskContext.get().partitionId(), None, None

    def made(size: int, **columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(size, _KINDS[k])) for c, k in _COMPARED.items()],
                                          names=list(_COMPARED))

    def edge(row: pa.RecordBatch, number: int) -> pa.RecordBatch:
        return made(1, edge=pa.array([number]), **{c: row[c] for c in ("doc_id", "start", "backwards", "first", "second")})

    for batch in batches:
        for at in range(0, batch.num_rows, TOGETHER):
            rows = batch.slice(at, TOGETHER)
            head = head or rows.slice(0, 1)
            if last:
                rows = pa.concat_batches([last, rows])
            last = rows.slice(rows.num_rows - 1)
            found, reach = _compared(rows)
            yield made(len(found), **{c: pa.array(found[:, k]) for k, c in enumerate(("doc_id", "start", "end"))})
            yield made(len(reach), reach=pa.array(reach), **{c: rows[c] for c in ("doc_id", "start", "backwards", "anchor")})
    if last:
        yield edge(head, 2 * part)
        yield edge(last, 2 * part + 1)


def _compare_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = [b for b in batches if b.num_rows]
    if batches:
        found = _compared(pa.concat_batches(batches))[0]
        yield pa.RecordBatch.from_arrays([pa.array(found[:, k]) for k in range(3)], names=["doc_id", "start", "end"])


def _merged(spans: DataFrame) -> DataFrame:
    """doc_id and ``spans``: its spans in order, with those that overlap or touch made one."""
    # A document's spans are no more than its words.
    sets = spans.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    return sets.select("doc_id", F.expr("""
        aggregate(spans, cast(array() AS array<struct<start: bigint, end: bigint>>), (done, s) ->
            if(size(done) > 0 AND element_at(done, -1).end >= s.start,
               concat(slice(done, 1, size(done) - 1), array(named_struct(
                   'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, s.end)))),
               concat(done, array(s))))""").alias("spans"))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every window of ``LEAST`` words inside the spans of each text, and whether it is known.

    Of equal known windows of a text one is enough.
    """
    for batch in batches:
        for at in range(batch.num_rows):
            for _, _, data, offsets in text_blocks(batch.column("text")[at:at + 1]):
                hashes = shingle_hashes(split_words(data, offsets).hashes, LEAST)
                inside, known = np.zeros((2, len(hashes)), bool)
                for marks, column in ((inside, "spans"), (known, "known")):
                    for span in batch.column(column)[at].as_py() or ():
                        marks[max(span["start"], 0):max(span["end"] - LEAST + 1, 0)] = True
                old = np.flatnonzero(inside & known)
                starts = np.r_[np.flatnonzero(inside & ~known), old[np.unique(hashes[old], return_index=True)[1]]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[starts].view(np.int64)),
                     pa.array(np.full(len(starts), batch.column("doc_id")[at].as_py(), np.int64)), pa.array(starts),
                     pa.array(known[starts])],
                    names=["window", "doc_id", "start", "known"])


def _hidden(texts: DataFrame, reaches: DataFrame, known: DataFrame) -> DataFrame:
    """doc_id, start and end of shared windows that no neighbours showed.

    Between two suffixes that share a passage, others may sort that share more on one side of the anchor
    and less on the other. What a suffix can share at most is its reach to both sides. Where that is
    a passage and not all known, the windows around its anchor are compared by hash in all documents.
    """
    most = reaches.groupBy("doc_id", "start", "anchor").agg(
        F.max(F.expr("if(backwards, reach, 0)")).alias("left"), F.max(F.expr("if(backwards, 0, reach)")).alias("right"))
    most = most.where(F.col("left") + F.col("right") >= LEAST).select(
        "doc_id", "anchor", F.expr("start - left").alias("start"), F.expr("start + right").alias("end"))
    most = staged(most.join(known, "doc_id", "left").select("doc_id", "anchor", "start", "end", F.expr(
        "NOT exists(coalesce(spans, array()), s -> s.start <= start AND s.end >= end)").alias("open")),
        "repeated_passages_reach")
    around = most.join(most.where("open").select("anchor").distinct(), "anchor", "left_semi")
    spans = around.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    spans = spans.join(known.withColumnRenamed("spans", "known"), "doc_id", "left")
    windows = staged(texts.join(spans, "doc_id").select("doc_id", "text", "spans", "known").mapInArrow(
        _windows, "window bigint, doc_id bigint, start bigint, known boolean"), "repeated_passages_windows")
    # Stored, so that the join can split a window that very many documents have.
    shared = staged(windows.groupBy("window").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.min("known").alias("known"))
        .where("low < high AND NOT known").select("window"), "repeated_passages_shared")
    return windows.where("NOT known").join(shared, "window", "left_semi").select(
        "doc_id", "start", (F.col("start") + LEAST).alias("end"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, start and end (in words, end exclusive) of passages that another document has too.

    Passages have at least 50 words; words are runs of characters other than ASCII white space.
    Overlapping and touching passages of a document are merged. Documents without such a passage give no
    row, nor do null and empty texts and rows without an id. Rows that repeat an id count as one
    document. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    suffixes = staged(each_text(texts, shared_anchors(texts, LEAST, GRAM), "anchor bigint, start bigint, after binary, "
                                "before binary", _suffixes, LEAST, GRAM), "repeated_passages")
    both = [suffixes.select(F.lit(turned).alias("backwards"), F.col(first).alias("first"), F.col(second).alias("second"),
                            "doc_id", "start", "anchor")
            for turned, first, second in ((False, "after", "before"), (True, "before", "after"))]
    order = ["backwards", "first", "second", "doc_id", "start"]
    # Copies are ordered by id too, so many of them may be split over partitions.
    found = staged(both[0].union(both[1]).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _compare, ", ".join(f"{c} {k}" for c, k in _COMPARED.items())), "repeated_passages")
    # Two rows for each partition of the sort.
    edges = (found.where("edge IS NOT NULL").coalesce(1).sortWithinPartitions("edge")
             .select(*order).mapInArrow(_compare_edges, "doc_id bigint, start bigint, end bigint"))
    spans = found.where("end IS NOT NULL").select("doc_id", "start", "end").union(edges)
    hidden = _hidden(texts, found.where("reach IS NOT NULL"), _merged(spans))
    return _merged(spans.union(hidden)).select("doc_id", F.explode("spans").alias("span")).select("doc_id", "span.*")


def documents_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents of a folder share."""
    return repeated_passages(read(spark, folder, "documents", "doc_id", "text"))
