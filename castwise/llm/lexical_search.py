"""Ranked lexical search for many items over all documents, by hashed max-sketches.

A term's impact on a document depends on how often and in how long a text it stands, and on how few
documents have it. The impacts of a document are folded into a sketch: each term is hashed to a
coordinate, which keeps the largest impact. Summed over an item's terms, a sketch gives an upper bound of
the score. Each task scores documents exactly from the largest bound down until no bound reaches the
worst of the best scores found so far; the best of all tasks are then merged.

Scores are integers: a term that df of N documents have weighs w = floor(1000 * ln((2N + 2) / (2df + 1))). With tf
occurrences in a document of n terms, where documents have L terms in all, its impact is
w * (10**9 * tf // (1000 * tf + 12 * m)) with m = 75 + 25 * n * N // L.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castwise.llm.tables import read, staged
from castwise.llm.words import plain_words, text_blocks

SKETCH = 4096        # coordinates of a sketch
TOGETHER = 1024      # documents whose sketches are looked up at once
STEP = 64            # documents that are scored exactly at once
BLOCK = 1_000_000    # bytes of items that are searched for together


@dataclass
class Items:
    """Items to search for. Item ``i`` has terms ``terms[cuts[i]:cuts[i + 1]]``, as places in ``known``."""

    ids: list[int]
    known: np.ndarray  # sorted hashes of all terms
    terms: np.ndarray
    cuts: np.ndarray


def _items(ids: list[int], texts: list[str]) -> Items:
    hashes, cuts = [np.empty(0, np.uint64)], [0]
    for _, _, data, offsets in text_blocks(pa.array(texts, pa.string())):
        found, first = plain_words(data, offsets)
        hashes.append(found)
        cuts += (first[1:] + cuts[-1]).tolist()
    known, terms = np.unique(np.concatenate(hashes), return_inverse=True)
    return Items(ids, known, terms, np.array(cuts))


def _item_blocks(items: DataFrame) -> Iterator[Items]:
    """The items in blocks, one at a time in memory."""
    ids, texts, size = [], [], 0
    for item, text in items.toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text.encode())
        if size >= BLOCK:
            yield _items(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield _items(ids, texts)


def _occurrences(hashes: np.ndarray, first: np.ndarray, known: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and number of occurrences of each known term that a document has, in order."""
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    at = np.flatnonzero(known[place] == hashes)
    document = np.searchsorted(first, at, side="right") - 1
    pairs, times = np.unique(document * len(known) + place[at], return_counts=True)
    return pairs // len(known), pairs % len(known), times


def _statistics(items: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = items.value.known
        holders, documents, length = np.zeros(len(known), np.int64), 0, 0
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                hashes, first = plain_words(data, offsets)
                holders += np.bincount(_occurrences(hashes, first, known)[1], minlength=len(known))
                documents += int((np.diff(first) > 0).sum())
                length += len(hashes)
        at = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[-2, -1, at]), pa.array(np.r_[documents, length, holders[at]])], names=["term", "amount"])
    return run


@dataclass
class Corpus:
    """Number of documents with terms, their terms, and the weight of each known term."""

    documents: int
    length: int
    weights: np.ndarray


def _corpus(texts: DataFrame, items: Broadcast) -> Corpus:
    rows = dict(texts.select("text").mapInArrow(_statistics(items), "term bigint, amount bigint")
                .groupBy("term").agg(F.sum("amount")).collect())  # a row per term of the items
    count = rows.get(-2, 0)
    weights = [math.floor(1000 * math.log((2 * count + 2) / (2 * rows.get(term, 0) + 1)))
               for term in range(len(items.value.known))]
    return Corpus(count, rows.get(-1, 0), np.array(weights, np.int64))


class _Best:
    """The best documents of one item so far."""

    def __init__(self, size: int):
        self.size, self.scores, self.docs = size, np.empty(0, np.int64), np.empty(0, np.int64)

    def may_enter(self, scores: np.ndarray, docs: np.ndarray) -> np.ndarray:
        if len(self.scores) < self.size:
            return scores > 0
        return (scores > self.scores[-1]) | ((scores == self.scores[-1]) & (docs < self.docs[-1]))

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        real = scores > 0
        scores, docs = np.r_[self.scores, scores[real]], np.r_[self.docs, docs[real]]
        order = np.lexsort((docs, -scores))[:self.size]
        self.scores, self.docs = scores[order], docs[order]


def _search_block(best: list[_Best], docs: np.ndarray, hashes: np.ndarray, first: np.ndarray, items: Items,
                  corpus: Corpus) -> None:
    """Take the documents of a block into the best of each item."""
    terms = len(items.known)
    document, term, times = _occurrences(hashes, first, items.known)
    if not len(term):
        return
    size = 75 + 25 * np.diff(first) * corpus.documents // corpus.length
    impacts = corpus.weights[term] * (10**9 * times // (1000 * times + 12 * size[document]))
    pairs = document * terms + term
    sketches = np.zeros((SKETCH, len(docs)), np.int64)
    np.maximum.at(sketches, ((items.known[term] % np.uint64(SKETCH)).astype(np.int64), document), impacts)
    slots = (items.known % np.uint64(SKETCH)).astype(np.int64)
    for i, found in enumerate(best):
        wanted = items.terms[items.cuts[i]:items.cuts[i + 1]]
        if not len(wanted):
            continue
        bounds = sketches[slots[wanted]].sum(0)
        left = np.flatnonzero(found.may_enter(bounds, docs))
        left = left[np.lexsort((docs[left], -bounds[left]))]
        while len(left):
            now, left = left[:STEP], left[STEP:]
            asked = now[:, None] * terms + wanted
            place = np.minimum(np.searchsorted(pairs, asked), len(pairs) - 1)
            found.add(np.where(pairs[place] == asked, impacts[place], 0).sum(1), docs[now])
            left = left[found.may_enter(bounds[left], docs[left])]


def _search(items: Broadcast, corpus: Corpus, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in items.value.ids]
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for a, _, data, offsets in text_blocks(batch.column("text")):
                hashes, first = plain_words(data, offsets)
                for at in range(0, len(first) - 1, TOGETHER):
                    cuts = first[at:at + TOGETHER + 1]
                    _search_block(best, ids[a + at:a + at + len(cuts) - 1], hashes[cuts[0]:cuts[-1]],
                                  cuts - cuts[0], items.value, corpus)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(items.value.ids, np.int64), [len(b.docs) for b in best])),
             pa.array(np.concatenate([b.docs for b in best])), pa.array(np.concatenate([b.scores for b in best]))],
            names=["item_id", "doc_id", "score"])
    return run


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """item_id, rank (from 1), doc_id and score: the ``k`` documents with the highest scores for each item.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; only ASCII letters
    are lower-cased. Documents with a score of 0 are left out, and equal scores are ranked by id. Null
    and empty texts have no terms; items without terms give no row. Documents without an id aren't
    counted or ranked; those that repeat one are ranked each. Items without an id are left out;
    of items that repeat one, the text that sorts first counts. Other columns are ignored.

    Items are read in blocks of about 1 MB, and all documents are searched for one block at a time.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    wanted = (items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
              .where("item_id IS NOT NULL").groupBy("item_id").agg(F.min("text").alias("text")).where("text != ''"))
    context = docs.sparkSession.sparkContext
    found = docs.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for block in _item_blocks(wanted):
        if not len(block.known):
            continue
        shared = context.broadcast(block)
        found = found.union(staged(texts.mapInArrow(
            _search(shared, _corpus(texts, shared), k), "item_id bigint, doc_id bigint, score bigint"), "lexical_search"))
        shared.destroy()
    order = [F.desc("score"), "doc_id"]
    # Ranked within parts first, so that one item's rows from all tasks never meet at once.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    return (found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", part).orderBy(*order)))
            .where(F.col("rank") <= k)
            .withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
            .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))


def documents_best_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents of a folder for each benchmark item."""
    return best_documents(read(spark, folder, "documents", "doc_id", "text"),
                          read(spark, folder, "benchmark", "item_id", "text"))


# Over the tables documents and benchmark.
BEST_DOCUMENTS_SQL = """
WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
    FROM documents),
wanted AS (
    SELECT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
    FROM benchmark),
sizes AS (SELECT doc_id, count(*) AS n FROM terms GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS length FROM sizes),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(DISTINCT doc_id) + 1)))::BIGINT AS w
    FROM terms, corpus GROUP BY term),
times AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY doc_id, term),
scores AS (
    SELECT item_id, doc_id,
           sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // length))))::BIGINT AS score
    FROM wanted JOIN times USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), corpus
    GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20
"""
