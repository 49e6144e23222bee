"""Text quality scored by a factorisation machine.

Features of a text are its words, hashed to buckets and scaled to unit length, and statistics of
its structure and size. Besides a weight, every feature has a short vector, and each pair of
features adds the product of their vectors. By the identity
``2 * sum_{i<j} <v_i, v_j> x_i x_j = |sum_i v_i x_i|^2 - sum_i |v_i x_i|^2`` a text is scored in time linear in
its length.

The model is fitted on a bounded sample of labelled texts (``SAMPLE`` rows, drawn by a hash of the
id); every text is scored. Labels, ids, languages and sources are never features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castwise.llm.tables import read
from castwise.llm.words import Words, split_words, text_blocks

SAMPLE = 4000
BUCKETS = 1 << 15
RANK = 6
STEPS = 100
THRESHOLD = 0.7
# Texts below this score are dropped when a corpus is filtered.
REJECTED = 0.5

# Characters counted as shares of a text's bytes.
BYTE_GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:?", "mark": b"#$%&*=+~^",
    "shout": b"!", "bar": b"|<>{}[]/\\", "line": b"\n", "wide": bytes(range(0x80, 0x100)),
}


@dataclass
class Features:
    """Sparse word features (row, bucket, value), sorted by row, and dense statistics."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    stats: np.ndarray


def _per_text(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between consecutive ``cuts``."""
    return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][cuts]).astype(np.float64)


def structure(words: Words, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per text; an empty text has zeros."""
    size = np.maximum(np.diff(offsets), 1)
    count = np.diff(words.first)
    some = np.maximum(count, 1)
    columns = []
    for group in BYTE_GROUPS.values():
        table = np.zeros(256, bool)
        table[list(group)] = True
        columns.append(np.sqrt(_per_text(table[words.data], offsets) / size))
    h = words.hashes
    repeated = np.r_[False, h[1:] == h[:-1]] if len(h) else np.empty(0, bool)
    owner = np.repeat(np.arange(len(count)), count)
    distinct = np.bincount(np.unique(h ^ (owner.astype(np.uint64) << np.uint64(44)), return_index=True)[1]
                           .astype(np.int64), minlength=len(h)).astype(bool) if len(h) else repeated
    columns += [_per_text(repeated, words.first) / some, _per_text(distinct, words.first) / some,
                np.log1p(_per_text(words.ends - words.starts, words.first) / some),
                np.log1p(count) / 5]
    return np.column_stack(columns).astype(np.float32)


def features(data: np.ndarray, offsets: np.ndarray) -> Features:
    words = split_words(data, offsets)
    texts = len(offsets) - 1
    owner = np.repeat(np.arange(texts, dtype=np.int64), np.diff(words.first))
    key, count = np.unique(owner * BUCKETS + (words.hashes % np.uint64(BUCKETS)).astype(np.int64),
                           return_counts=True)
    rows = key // BUCKETS
    length = np.sqrt(np.bincount(rows, count.astype(np.float64) ** 2, minlength=texts))
    return Features(rows, key % BUCKETS, (count / length[rows]).astype(np.float32),
                    structure(words, offsets))


def _grouped(index: np.ndarray, columns: np.ndarray, size: int) -> np.ndarray:
    """Sums of each row of ``columns`` by group."""
    return np.stack([np.bincount(index, c, minlength=size) for c in columns])


class FactorisationMachine:
    """A logistic model with pairwise interactions of low rank.

    Column ``i`` of the table holds the weight and then the vector of feature ``i``: first the
    buckets, then the statistics. Statistics are standardised by the means and deviations of the
    training sample.
    """

    def __init__(self, stats: int, seed: int = 7):
        start = np.random.default_rng(seed).normal(0, 0.05, (1 + RANK, BUCKETS + stats))
        start[0] = 0
        self.table = start.astype(np.float32)
        self.bias = 0.0
        self.mean, self.scale = np.zeros(stats, np.float32), np.ones(stats, np.float32)

    def _totals(self, f: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logits of the texts, with their weighted sums of columns and their statistics."""
        dense = np.clip((f.stats - self.mean) / self.scale, -4, 4)
        part, tail = self.table[:, f.buckets] * f.values, self.table[:, BUCKETS:]
        total = _grouped(f.rows, part, len(dense)) + tail @ dense.T
        squares = np.bincount(f.rows, (part[1:] ** 2).sum(0), minlength=len(dense))
        squares += (tail[1:] ** 2).sum(0) @ dense.T ** 2
        return self.bias + total[0] + ((total[1:] ** 2).sum(0) - squares) / 2, total, dense

    def fit(self, f: Features, labels: np.ndarray, steps: int = STEPS, rate: float = 0.05,
            decay: float = 1e-5) -> None:
        """Minimise the logistic loss, with both classes weighted alike, by Adam."""
        self.mean, self.scale = f.stats.mean(0), f.stats.std(0) + 1e-3
        good = labels == 1
        weight = np.where(good, 0.5 / max(good.sum(), 1), 0.5 / max((~good).sum(), 1))
        moment, spread = np.zeros_like(self.table), np.zeros_like(self.table)
        for step in range(1, steps + 1):
            logits, total, dense = self._totals(f)
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - good) * weight
            total[0] = 1
            pull = (total * error).astype(np.float32)
            own = np.bincount(f.buckets, f.values ** 2 * error[f.rows], minlength=BUCKETS)
            slope = np.hstack([_grouped(f.buckets, pull[:, f.rows] * f.values, BUCKETS), pull @ dense])
            slope[1:] -= self.table[1:] * np.r_[own, error @ dense ** 2]
            slope += decay * self.table
            moment = 0.9 * moment + 0.1 * slope
            spread = 0.99 * spread + 0.01 * slope ** 2
            self.table -= (rate * moment / (1 - 0.9 ** step)
                           / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
            self.bias -= rate * float(error.sum())

    def score(self, f: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._totals(f)[0], -30, 30)))


def held_out(id_col: str = "doc_id") -> Column:
    """The fold of ids that training never sees."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorisationMachine:
    """Fit on at most ``sample`` texts with a label 0 or 1 outside the held-out fold.

    ``docs`` has doc_id and text, ``labels`` has doc_id and quality. The features of the sample,
    not its texts, are brought to the driver. Without labelled texts every score is 0.5 or so.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & ~held_out())
             .groupBy("doc_id").agg(F.min("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_blocks(batch.column("text")):
                f = features(data, offsets)
                cuts = pa.array(np.searchsorted(f.rows, np.arange(b - a + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(cuts, pa.array(f.buckets, pa.int32())),
                         pa.ListArray.from_arrays(cuts, pa.array(f.values, pa.float32())),
                         pa.array(f.stats.tolist(), pa.list_(pa.float32()))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], batch.column("quality")[a:b], *lists],
                    names=["doc_id", "quality", "buckets", "values", "stats"])

    # The sample's size is the bound of what is broadcast here and collected below.
    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").mapInArrow(
        extract, "doc_id bigint, quality int, buckets array<int>, values array<float>, stats array<float>")
        .toArrow().sort_by("doc_id"))
    model = FactorisationMachine(len(BYTE_GROUPS) + 4)
    if rows.num_rows:
        lists = rows["buckets"].combine_chunks()
        stats = np.array(rows["stats"].to_pylist(), np.float32)
        owner = np.repeat(np.arange(rows.num_rows), lists.value_lengths().to_numpy())
        model.fit(Features(owner, lists.flatten().to_numpy().astype(np.int64),
                           rows["values"].combine_chunks().flatten().to_numpy(), stats),
                  rows["quality"].to_numpy())
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine, text_col: str = "text",
                  score_col: str = "score") -> DataFrame:
    """``docs`` with a column ``score_col`` from 0 to 1 appended; null texts score as empty ones.

    Repeated rows repeat. A column of ``docs`` with that name is replaced.
    """
    fields = [f for f in docs.schema.fields if f.name != score_col]
    at = [f.name for f in fields].index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_blocks(batch.column(at)):
                scores = pa.array(model.score(features(data, offsets)), pa.float64())
                yield pa.RecordBatch.from_arrays([*(c[a:b] for c in batch.columns), scores],
                                                 names=[*batch.schema.names, score_col])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return docs.select(*[F.col(f"`{f.name}`") for f in fields]).mapInArrow(run, f"{kinds}, `{score_col}` double")


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, from a model fitted on the folder's labels."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    model = fit_quality(docs, read(spark, folder, "labels", "doc_id", "quality"))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
