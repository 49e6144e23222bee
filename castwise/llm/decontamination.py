"""Finding benchmark items inside documents by SimHash fingerprints.

Items and documents are sets of five-word shingles with weights (how often each occurs), of words
split at punctuation, whatever their case. A document is compared by windows as long as the item.
A window can reach the least similarity only if enough of its shingles occur in the benchmark at
all; those windows get a 64-bit SimHash. The fingerprints of the items are indexed by eight blocks
of eight bits: if two fingerprints differ in at most ``RADIUS`` bits, some block differs in at most
``RADIUS // 8``, so looking up each block's neighbours finds every item within the radius. The
weighted similarity of each candidate is then computed exactly.

The benchmark is a set of queries: it goes through the documents in blocks of ``ITEMS`` items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castwise.llm.tables import read, staged
from castwise.llm.words import plain_words, shingle_hashes, text_blocks

WORDS = 5
LEAST = 0.75
# Fingerprints at the least similarity differ in 11 bits on average, with a deviation of 3.
RADIUS = 23
BLOCKS = 8
ITEMS = 20_000


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of each text in order, and the offset of each text's shingles.

    A text of fewer than five words has its whole sequence as one shingle.
    """
    hashes, first = plain_words(data, offsets)
    count = np.diff(first)
    full = shingle_hashes(hashes, WORDS)
    parts = [full[a:a + n - WORDS + 1] if n >= WORDS else shingle_hashes(hashes[a:a + n], max(n, 1))
             for a, n in zip(first[:-1].tolist(), count.tolist(), strict=True)]
    return np.concatenate([np.empty(0, np.uint64), *parts]), np.r_[0, np.cumsum([len(p) for p in parts])]


def fingerprint(window: np.ndarray) -> int:
    """The SimHash of shingles; repeated ones count as often as they occur."""
    bits = np.unpackbits(window.view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(window)).tobytes(), "big")


def similarity(left: Counter, right: Counter) -> float:
    """Weight of the shared shingles over the weight of all."""
    shared = sum(min(n, right[s]) for s, n in left.items() if s in right)
    return shared / (left.total() + right.total() - shared)


class Benchmark:
    """Items indexed by the blocks of their fingerprints."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids, self.bags, self.prints, self.sizes = [], [], [], []
        found = [np.empty(0, np.uint64)]
        for a, b, data, offsets in text_blocks(pa.array(texts, pa.string())):
            hashes, cuts = shingles(data, offsets)
            found.append(hashes)
            for i in range(a, b):
                own = hashes[cuts[i - a]:cuts[i - a + 1]]
                if len(own):
                    self.ids.append(ids[i])
                    self.bags.append(Counter(own.tolist()))
                    self.prints.append(fingerprint(own))
                    self.sizes.append(len(own))
        self.known = np.unique(np.concatenate(found))
        self.by_size = {n: self._index([i for i, m in enumerate(self.sizes) if m == n])
                        for n in sorted(set(self.sizes))}

    def _index(self, items: list[int]) -> list[dict[int, list[int]]]:
        index: list[dict[int, list[int]]] = [{} for _ in range(BLOCKS)]
        for i in items:
            for block, table in enumerate(index):
                table.setdefault(self.prints[i] >> 8 * block & 255, []).append(i)
        return index

    def within_radius(self, size: int, window: int) -> set[int]:
        """Items of a size whose fingerprints differ from ``window`` in at most RADIUS bits."""
        near = set()
        for block, table in enumerate(self.by_size[size]):
            part = window >> 8 * block & 255
            for value, items in table.items():
                if (value ^ part).bit_count() <= RADIUS // BLOCKS:
                    near.update(i for i in items if (self.prints[i] ^ window).bit_count() <= RADIUS)
        return near

    def find(self, own: np.ndarray, hits: np.ndarray) -> dict[int, tuple[float, int]]:
        """Per item found in a text, the best window's similarity and first shingle."""
        best: dict[int, tuple[float, int]] = {}
        upto = np.r_[0, np.cumsum(hits)]
        for size in self.by_size:
            width = min(size, len(own))
            # Shared weight that the least similarity takes, for these two sizes.
            least = LEAST * (size + width) / (1 + LEAST)
            for at in np.flatnonzero(upto[width:] - upto[:-width] >= least - 1e-9).tolist():
                window = own[at:at + width]
                near = self.within_radius(size, fingerprint(window))
                bag = Counter(window.tolist()) if near else None
                for i in near:
                    value = similarity(bag, self.bags[i])
                    if value >= LEAST and value > best.get(i, (0, 0))[0]:
                        best[i] = (value, at)
        return best


def _blocks(items: DataFrame, size: int) -> Iterator[Benchmark]:
    rows = items.toLocalIterator()
    while block := list(islice(rows, size)):
        yield Benchmark([r[0] for r in block], [r[1] for r in block])


def _one_case(column: str) -> Column:
    """Text in capitals of any script: unlike lower case, they make ß and SS alike, and both small sigmas."""
    return F.upper(F.col(column))


def _search(texts: DataFrame, items: DataFrame, block: int) -> DataFrame:
    """item_id, similarity and first_word of the items found in each text, with the other columns of ``texts``.

    The items are read and searched for one block at a time.
    """
    kept = [c for c in texts.columns if c != "text"]
    names = [*kept, "item_id", "similarity", "first_word"]
    schema = ", ".join([*(f"{c} {k}" for c, k in texts.select(*kept).dtypes),
                        "item_id bigint, similarity double, first_word bigint"])

    def run(shared: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, least = shared.value, min(shared.value.sizes, default=1) * LEAST
        for batch in batches:
            rows = []
            for a, _, data, offsets in text_blocks(batch.column("text")):
                hashes, cuts = shingles(data, offsets)
                at = np.minimum(np.searchsorted(known.known, hashes), len(known.known) - 1)
                hits = known.known[at] == hashes if len(known.known) else np.zeros(len(hashes), bool)
                total = np.diff(np.r_[0, np.cumsum(hits)][cuts])
                for i in np.flatnonzero((total > 0) & (total >= least)).tolist():
                    part = slice(cuts[i], cuts[i + 1])
                    rows += [(a + i, known.ids[k], value, first)
                             for k, (value, first) in known.find(hashes[part], hits[part]).items()]
            texts_at, *found = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = [pa.int64(), pa.float64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(texts_at, pa.int64())) for c in kept),
                 *(pa.array(c, k) for c, k in zip(found, kinds, strict=True))], names=names)

    spark = texts.sparkSession
    queries = items.select(F.col("item_id").cast("long"), _one_case("text").alias("text")).where("text IS NOT NULL")
    found = spark.createDataFrame([], schema)
    for benchmark in _blocks(queries, block):
        shared = spark.sparkContext.broadcast(benchmark)
        found = found.union(staged(texts.mapInArrow(partial(run, shared), schema), "benchmark_matches"))
        shared.destroy()
    return found


def benchmark_matches(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      block: int = ITEMS) -> DataFrame:
    """doc_id, item_id, similarity and first_word of every benchmark item found in a document.

    ``items`` has item_id and text. ``first_word`` counts words from 0. Null and empty texts, on either
    side, match nothing. Repeated documents repeat, and other columns are ignored.
    """
    return _search(docs.select(F.col(id_col).cast("long").alias("doc_id"), _one_case(text_col).alias("text")), items, block)


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", block: int = ITEMS) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns. Texts decide, so ids may be null or repeat."""
    key = lambda text: [F.xxhash64(F.lit(seed), text) for seed in (1, 2)]
    texts = docs.select(*[k.alias(name) for k, name in zip(key(F.col(text_col)), ("key1", "key2"), strict=True)],
                        _one_case(text_col).alias("text"))
    found = _search(texts, items, block).select("key1", "key2").distinct()
    one, two = key(docs[text_col])
    return docs.join(found, (one == found["key1"]) & (two == found["key2"]), "left_anti")


def documents_benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents of a folder."""
    return benchmark_matches(read(spark, folder, "documents", "doc_id", "text"),
                             read(spark, folder, "benchmark", "item_id", "text"))
