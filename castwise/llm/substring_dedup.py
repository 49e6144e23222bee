"""Removing word sequences that an earlier document has too, by FM-indexes.

Two documents that share a window of 13 words share its anchor (see ``anchors``). Around each anchor
that several documents have, the run of windows with that anchor is cut out as a segment, and equal
segments are merged with the smallest id of a document that holds them. Segments are dealt to shards
by anchor, so a window and all its repeats meet in one shard, and no document has to be streamed
past every index. An anchor with too many different segments for one index has them cut into single
windows, which are dealt by their own hash. Each shard has an FM-index of its segments over a wavelet tree
of words. Its segments are streamed through it by backward search, and the interval of every window that
is matched in full gives the earliest document that has it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castwise.functions import join_frequent
from castwise.llm.anchors import each_text, shared_anchors
from castwise.llm.tables import read, staged
from castwise.llm.words import Words, split_words, text_blocks

WINDOW = 13
GRAM = 6
# Different segments of an anchor from which on they are cut, and rows at which an index is closed; and
# the same in characters, for long segments.
SHARD = 50_000
SHARD_SIZE = 16 << 20


class WaveletTree:
    """Counts of any symbol before any position, in one packed bit array per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.r_[ones, np.zeros(64 - len(ones) % 64, bool)], bitorder="little").view(np.uint64)
            before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]].astype(np.int32)
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.start = self._descend(np.arange(1 << bits), np.zeros(1 << bits, np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            block = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(packed[block] & mask)
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at

    def count(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position beside it."""
        return self._descend(symbols, at) - self.start[symbols]


class FmIndex:
    """Suffixes of a word sequence, sorted by their first 16 words, as deep as searches go."""

    def __init__(self, symbols: np.ndarray):
        rank = symbols.astype(np.int64)
        for step in (1, 2, 4, 8):
            ahead = np.r_[rank[step:], np.zeros(min(step, len(rank)), np.int64)]
            rank = np.unique(rank * (int(rank.max()) + 1) + ahead, return_inverse=True)[1]
        self.suffixes = np.argsort(rank, kind="stable")
        top = int(symbols.max())
        self.before = np.r_[0, np.cumsum(np.bincount(symbols, minlength=top + 1))]
        self.tree = WaveletTree(symbols[self.suffixes - 1], max(top.bit_length(), 1))
        self.symbols = symbols

    def repeats(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words from each start that are matched elsewhere too: which, and their intervals."""
        which = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.symbols))
        for back in range(length - 1, -1, -1):
            symbol = self.symbols[starts[which] + back]
            low = self.before[symbol] + self.tree.count(symbol, low)
            high = self.before[symbol] + self.tree.count(symbol, high)
            several = high - low > 1  # a window always matches itself
            which, low, high = which[several], low[several], high[several]
        return which, low, high


def earliest(segments: pa.Array, docs: np.ndarray) -> list[np.ndarray]:
    """For each segment, the smallest id that has each of its windows."""
    hashes, first = [], [0]
    for _, _, data, offsets in text_blocks(segments):
        words = split_words(data, offsets)
        hashes.append(words.hashes)
        first += (words.first[1:] + first[-1]).tolist()
    first = np.array(first)
    sizes = np.diff(first)
    # Each segment ends with the symbol 0.
    symbols = np.insert(np.unique(np.concatenate(hashes), return_inverse=True)[1] + 1, first[1:], 0)
    begins = first[:-1] + np.arange(len(sizes))
    windows = sizes - WINDOW + 1
    owner = np.repeat(np.arange(len(sizes)), windows)
    upto = np.r_[0, np.cumsum(windows)]
    starts = begins[owner] + np.arange(upto[-1]) - upto[owner]
    index = FmIndex(symbols)
    which, low, high = index.repeats(starts, WINDOW)
    found = docs[owner]
    if len(which):
        low, at, back = np.unique(low, return_index=True, return_inverse=True)
        holders = np.r_[np.repeat(docs, sizes + 1)[index.suffixes], 0]
        least = np.minimum.reduceat(holders, np.column_stack([low, high[at]]).ravel())[::2]
        found[which] = least[back]
    return np.split(found, upto[1:-1])


def _segments(words: Words, anchors: np.ndarray) -> list:
    cuts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1], True])
    starts, ends = cuts[:-1], cuts[1:] + WINDOW - 1
    held = anchors[starts] != 0
    starts, ends = starts[held], ends[held]
    texts = [words.text(a, b).decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
    return [anchors[starts].view(np.int64), starts, texts]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def answer(rows: pa.Table) -> pa.RecordBatch:
        found = earliest(rows["words"].combine_chunks(), rows["low"].to_numpy())
        return pa.RecordBatch.from_arrays(
            [*(rows[c].combine_chunks() for c in ("anchor", "segment", "high", "copies")),
             pa.array(found, pa.list_(pa.int64()))], names=["anchor", "segment", "high", "copies", "earliest"])

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        if held.num_rows >= SHARD or held.nbytes >= SHARD_SIZE:
            keys = held["shard"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may have more to come
            if cut:
                yield answer(held[:cut])
                held = held[cut:]
    if held is not None and held.num_rows:
        yield answer(held)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for at in range(batch.num_rows):
            raw = (batch.column("text")[at].as_py() or "").encode().split()
            repeated = batch.column("repeated")[at].as_py()
            if repeated:
                gone = np.zeros(len(raw) + 1, np.int64)
                starts = np.unique(repeated)
                gone[starts] += 1
                np.add.at(gone, starts + WINDOW, -1)
                kept = [raw[i] for i in np.flatnonzero(np.cumsum(gone)[:-1] == 0).tolist()]
            else:
                kept = raw
            rows.append((batch.column("doc_id")[at].as_py(), len(raw), len(raw) - len(kept), b" ".join(kept).decode()))
        if rows:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                names=["doc_id", "n_words", "n_removed", "kept"])


def deal(found: DataFrame, most: int = SHARD) -> DataFrame:
    """The segments with ``shard``, the key by which they are dealt: equal windows have equal ones.

    Where an anchor has more than ``most`` different segments, each of their windows becomes a segment.
    """
    size = F.char_length("words").alias("size")
    many = lambda rows: (rows.groupBy("anchor").agg(F.count("*").alias("count"), F.sum("size").alias("size"))
                         .where((F.col("count") > most) | (F.col("size") > SHARD_SIZE)).select("anchor"))
    hot = staged(many(found.select("anchor", "segment", size).join(
        many(found.select("anchor", size)), "anchor", "left_semi").distinct()), "remove_repeats_hot")
    whole = found.join(hot, "anchor", "left_anti").withColumn("shard", F.col("anchor"))
    cut = (found.join(hot, "anchor", "left_semi").withColumn("words", F.split("words", " "))
           .select("anchor", "doc_id", "version", "start", F.posexplode(F.expr(
               f"transform(sequence(1, size(words) - {WINDOW - 1}), i -> array_join(slice(words, i, {WINDOW}), ' '))"))
               .alias("at", "words"))
           .select("anchor", "doc_id", "version", (F.col("start") + F.col("at")).alias("start"), "words",
                   F.xxhash64("words").alias("segment")).withColumn("shard", F.col("segment")))
    return whole.unionByName(cut)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = SHARD) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, and ``kept``, the words that stay.

    A word goes if a window of 13 words that covers it also starts in a document with a smaller id.
    Null and empty texts have no words. Rows that repeat an id are one document to others and all give
    a row. Rows without an id lose nothing. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("version"))
    named = texts.where("doc_id IS NOT NULL")
    found = each_text(named, shared_anchors(named, WINDOW, GRAM), "anchor bigint, start bigint, words string",
                      _segments, WINDOW, GRAM)
    found = deal(staged(found.withColumn("segment", F.xxhash64("words")), "remove_repeats"), most)
    distinct = found.groupBy("anchor", "segment").agg(
        F.first("shard").alias("shard"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
        F.count("*").alias("copies"), F.first("words").alias("words"))
    searched = staged(
        distinct.repartition("shard").sortWithinPartitions("shard")
        .select("anchor", "segment", "low", "high", "copies", "words", "shard")
        .mapInArrow(_search, "anchor bigint, segment bigint, high bigint, copies bigint, earliest array<bigint>")
        .where(F.array_min("earliest") < F.col("high")).drop("high"), "remove_repeats")
    places = found.select("anchor", "segment", "doc_id", "version", "start")
    places = (join_frequent(places, searched, ["anchor", "segment"], places.count())
              .select("doc_id", "version", F.expr("filter(transform(earliest, (e, i) -> if(e < doc_id, start + i, -1)), "
                                                  "s -> s >= 0)").alias("starts")).where("size(starts) > 0"))
    repeated = staged(places.groupBy("doc_id", "version").agg(F.flatten(F.collect_list("starts")).alias("repeated")),
                      "remove_repeats")
    return (texts.join(repeated, ["doc_id", "version"], "left").select("doc_id", "text", "repeated")
            .mapInArrow(_remove, "doc_id bigint, n_words bigint, n_removed bigint, kept string"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and digests of the documents of a folder after removing repeated word sequences."""
    return remove_repeats(read(spark, folder, "documents", "doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
