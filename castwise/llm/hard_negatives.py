"""Hard negatives for training embeddings: rows of another label that score close to a positive.

Rows are dealt to shards and anchors to blocks, and each shard meets each block once. A shard is
indexed by an inverted multi-index: each half of the vectors has a codebook, and a pair of codes is
a cell. For an anchor, a code's half-score bound is the half product with its centre plus what its radius can
add; the cells are visited by the sum of both, largest first, from a heap over the two sorted lists
of codes. A visit ends as soon as no cell left can change any of the score windows asked for, so results
are those of a full scan. A first pass finds each anchor's positives, a second one the negatives in the
windows that those set.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castwise.llm.tables import staged

SHARD = 10_000   # rows that are indexed together, and anchors that meet them at once
CELL = 200       # rows of a cell, on average
ROUNDS = 4       # of fitting a codebook
SCALE = 256      # components are multiplied by this and rounded down
POSITIVES, NEGATIVES = 5, 3
LOW, HIGH = 50, 95  # least and largest score of a negative, in hundredths of its positive's
SLACK = 1e-6     # share by which rounding may lower a bound


def _matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones end with zeros."""
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy().astype(np.int64)
    out = np.zeros((len(column), max(width, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def codebook(half: np.ndarray, codes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres, the code of each row, and the largest distance of a code's rows from its centre."""
    centres = half[np.linspace(0, len(half) - 1, codes).astype(np.int64)]
    for last in (*[False] * ROUNDS, True):
        nearest = ((centres**2).sum(1) - 2 * half @ centres.T).argmin(1)
        if not last:
            used, size = np.unique(nearest, return_counts=True)
            order = np.argsort(nearest, kind="stable")
            centres = np.add.reduceat(half[order], np.r_[0, np.cumsum(size)[:-1]]) / size[:, None]
    radii = np.zeros(len(centres))
    np.maximum.at(radii, nearest, np.sqrt(((half - centres[nearest])**2).sum(1)))
    return centres, nearest, radii


class MultiIndex:
    """Rows in the cells of two codebooks."""

    def __init__(self, vectors: np.ndarray):
        codes = max(1, round(math.sqrt(len(vectors) / CELL)))
        self.middle = vectors.shape[1] // 2
        books = [codebook(half, codes) for half in (vectors[:, :self.middle], vectors[:, self.middle:])]
        self.books = [(centres, radii) for centres, _, radii in books]
        self.width = len(books[1][0])
        cells = books[0][1] * self.width + books[1][1]
        self.order = np.argsort(cells, kind="stable")
        self.vectors = vectors[self.order]
        self.cuts = np.searchsorted(cells[self.order], np.arange(len(books[0][0]) * self.width + 1)).tolist()

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """The largest score that each cell can have, falling, and the cell's rows from and to."""
        sides = []
        for half, (centres, radii) in zip((anchor[:self.middle], anchor[self.middle:]), self.books, strict=True):
            bounds = centres @ half + radii * np.sqrt(half @ half)
            bounds += SLACK * (1 + np.abs(bounds))
            order = np.argsort(-bounds)
            sides.append((order.tolist(), bounds[order].tolist()))
        (first, high), (second, low) = sides
        heap = [(-high[0] - low[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(second):
                heapq.heappush(heap, (-high[i] - low[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-high[i + 1] - low[0], i + 1, 0))
            cell = first[i] * self.width + second[j]
            if self.cuts[cell] < self.cuts[cell + 1]:
                yield -bound, self.cuts[cell], self.cuts[cell + 1]

    def best(self, anchor: np.ndarray, allowed: np.ndarray, ids: np.ndarray, windows: np.ndarray, k: int
             ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (least and largest score), ids and scores of the ``k`` best allowed rows inside.

        ``allowed`` and ``ids`` are in the order of the index. Equal scores go by id.
        """
        rows, scores = np.empty(0, np.int64), np.empty(0)
        waiting, size, enough = [], 0, 8 * k
        for bound, a, b in self.cells(anchor):
            if size >= enough:
                rows, scores = self._scored(anchor, allowed, rows, scores, waiting)
                if all(self._certain(scores, bound, *window, k) for window in windows.tolist()):
                    waiting = []
                    break
                waiting, size, enough = [], 0, 2 * enough
            waiting.append(np.arange(a, b))
            size += b - a
        rows, scores = self._scored(anchor, allowed, rows, scores, waiting)
        found = []
        for low, high in windows.tolist():
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            inside = inside[np.lexsort((ids[rows[inside]], -scores[inside]))[:k]]
            found.append((ids[rows[inside]], scores[inside]))
        return found

    def _scored(self, anchor: np.ndarray, allowed: np.ndarray, rows: np.ndarray, scores: np.ndarray,
                waiting: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        new = np.concatenate([np.empty(0, np.int64), *waiting])
        new = new[allowed[new]]
        return np.r_[rows, new], np.r_[scores, self.vectors[new] @ anchor]

    @staticmethod
    def _certain(scores: np.ndarray, bound: float, low: float, high: float, k: int) -> bool:
        """Whether rows that score ``bound`` at most can't be among the ``k`` best of the window."""
        if bound < low:
            return True
        inside = scores[(scores >= low) & (scores <= high)]
        return len(inside) >= k and bound < np.partition(inside, -k)[-k]


def _positives(count: int):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        return _searched(rows, anchors, count, same=True)
    return run


def _negatives(count: int):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        return _searched(rows, anchors, count, same=False)
    return run


def _searched(rows: pa.Table, anchors: pa.Table, k: int, same: bool) -> pa.Table:
    """anchor_id, place of the window, id and score of the best rows for each window of each anchor."""
    made = [[np.empty(0, np.int64)] for _ in range(4)]
    if rows.num_rows and anchors.num_rows:
        vectors = _matrix(rows["vector"])
        asked = _matrix(anchors["vector"], vectors.shape[1])
        index = MultiIndex(np.pad(vectors, ((0, 0), (0, asked.shape[1] - vectors.shape[1]))))
        ids, labels = (rows[c].to_numpy()[index.order] for c in ("id", "label"))
        for i, (anchor, label) in enumerate(zip(*(anchors[c].to_pylist() for c in ("id", "label")), strict=True)):
            if same:
                windows, allowed = np.array([[-np.inf, np.inf]]), (labels == label) & (ids != anchor)
            else:
                windows, allowed = np.array(anchors["windows"][i].as_py(), np.float64), labels != label
            for place, (found, scores) in enumerate(index.best(asked[i], allowed, ids, windows, k)):
                for column, values in zip(made, (np.full(len(found), anchor), np.full(len(found), place), found,
                                                 scores.astype(np.int64)), strict=True):
                    column.append(values)
    return pa.table([np.concatenate(c) for c in made], names=["anchor_id", "place", "id", "score"])


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    ``anchors`` has the ids of the rows to mine for, as ``anchor_id``. Components are multiplied by 256 and rounded
    down; a score is the inner product of two such vectors. Higher scores come first, equal ones go by
    id. The positives of an anchor are its 5 best other rows of the same label. For each of them, the 3 best rows
    of other labels are returned whose score is 50 to 95 hundredths of the positive's.

    Rows without an id, a label or a vector, or with a component that is null or not finite, take no
    part. Of rows that repeat an id, the one that sorts first by label and vector counts. Shorter vectors are
    filled up with zeros. Other columns are ignored.
    """
    vector = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.expr(
        f"forall(`{vector_col}`, x -> coalesce(abs(x) < double('infinity'), false))"))
    rows = staged(usable.select(F.col(id_col).cast("long").alias("id"), F.struct(
        F.col(label_col).cast("long").alias("label"), vector.alias("vector")).alias("row"))
        .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "hard_negatives")
    wanted = staged(rows.join(anchors.select(F.col("anchor_id").cast("long").alias("id")).distinct(), "id", "left_semi"),
                    "hard_negatives")
    shards, blocks = (max(1, math.ceil(t.count() / SHARD)) for t in (rows, wanted))
    place = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    dealt = rows.withColumn("shard", place(shards)).withColumn("block", every(blocks)).groupBy("shard", "block")
    schema = "anchor_id bigint, place bigint, id bigint, score bigint"

    def search(asked: DataFrame, run) -> DataFrame:
        met = asked.withColumn("block", place(blocks)).withColumn("shard", every(shards))
        return dealt.cogroup(met.groupBy("shard", "block")).applyInArrow(run, schema)

    positives = staged(_ranked(search(wanted, _positives(POSITIVES)), ["anchor_id"], POSITIVES).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        (F.col("rank") - 1).cast("long").alias("place")), "hard_negatives")
    # Rounded inwards: scores are integers.
    window = F.array(F.ceil(F.col("positive_score") * LOW / 100), F.floor(F.col("positive_score") * HIGH / 100))
    windows = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(
        F.struct("place", window.alias("window")))).alias("windows"))
    found = search(wanted.join(windows.withColumn("windows", F.col("windows.window")), "id"), _negatives(NEGATIVES))
    return (_ranked(found, ["anchor_id", "place"], NEGATIVES).join(positives, ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
