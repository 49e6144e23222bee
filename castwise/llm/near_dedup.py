"""Near-duplicate documents by SetSketch registers.

A document is the set of its five-word shingles (ASCII letters in lower case). Each of its
registers keeps the smallest of the exponential values that the register's hash gives its shingles, as
an exponent of ``BASE`` truncated to 16 bits; so the registers of a union are the larger ones of each pair.
Documents that agree on all registers of a band are candidates. The joint likelihood of two
registers vectors (Ertl, 2021) estimates their similarity, which drops hopeless pairs, and the
remaining pairs are verified on their full shingle sets.

Documents with equal sets are one class, which only its smallest id represents. Within a band's
bucket all classes are paired with the smallest one, never with each other. Only where classes of one
bucket are still apart after those links are verified are they paired across the gap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castwise.llm.components import connected_components
from castwise.llm.tables import read, staged
from castwise.llm.words import Words, mix, shingle_hashes, split_words, text_blocks

WORDS = 5
PERCENT = 75          # least similarity, in hundredths
BANDS, ROWS = 60, 6   # misses a pair at the least similarity once in 100,000 times
BASE = 1.001
COMPARED = 256        # registers that the estimate uses
# Estimates at the least similarity have a standard deviation of 0.03.
LEAST_ESTIMATE = 0.63
# Classes of a bucket that are compared at once with as many others.
TILE = 500
TILE_SHINGLES = 4_000_000


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and the offset of each text's set.

    A text of fewer than five words has its whole sequence as one shingle; one without words has none.
    """
    texts = len(words.first) - 1
    count = np.diff(words.first)
    owner = np.repeat(np.arange(texts), count)
    full = shingle_hashes(words.hashes, WORDS)
    inside = owner[:len(full)] == owner[len(owner) - len(full):]
    short = np.flatnonzero((count > 0) & (count < WORDS))
    whole = np.zeros(len(short), np.uint64)
    for k in range(WORDS - 1):
        more = count[short] > k
        whole[more] = mix(whole[more] + words.hashes[words.first[short[more]] + k])
    owner = np.r_[owner[:len(full)][inside], short]
    hashes = np.r_[full[inside], whole]
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.r_[True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])][:len(owner)]
    owner, hashes = owner[new], hashes[new]
    return hashes, np.searchsorted(owner, np.arange(texts + 1))


def registers(hashes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """One row of registers per set; an empty set has zeros."""
    filled = np.flatnonzero(np.diff(cuts))
    out = np.zeros((len(cuts) - 1, BANDS * ROWS), np.uint16)
    if len(filled):
        seeds = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
        for i in range(BANDS * ROWS):
            values = (hashes ^ seeds[2 * i]) * (seeds[2 * i + 1] | np.uint64(1))
            smallest = np.minimum.reduceat(values, cuts[filled])
            rate = -np.log1p(-(smallest.astype(np.float64) + 1) / 2.0 ** 64.0001)
            out[filled, i] = np.clip(1 - np.log(rate) / np.log(BASE), 0, 65535)
    return out


def estimate(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """The similarity of each pair of sets with the largest joint likelihood.

    ``left`` and ``right`` hold a row of registers per pair, ``n_left`` and ``n_right`` the set sizes.
    """
    above, below = (left > right).sum(1), (left < right).sum(1)
    equal = left.shape[1] - above - below
    u, v = n_left / (n_left + n_right), n_right / (n_left + n_right)
    best, found = np.full(len(u), -np.inf), np.zeros(len(u))

    def chance(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-12)

    for share in np.linspace(0.01, 1, 100):
        similarity = share * np.minimum(u / v, v / u)
        more, less = chance(u - v * similarity), chance(v - u * similarity)
        likelihood = (above * np.log(more) + below * np.log(less)
                      + equal * np.log(np.maximum(1 - more - less, 1e-12)))
        better = likelihood > best
        best[better], found[better] = likelihood[better], similarity[better]
    return found


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, data, offsets in text_blocks(batch.column("text"), 1 << 20):
            hashes, cuts = shingle_sets(split_words(data, offsets, lower=True))
            found = registers(hashes, cuts)
            sums = [np.diff(np.r_[np.uint64(0), np.cumsum(h, dtype=np.uint64)][cuts])
                    for h in (hashes, mix(hashes))]
            keys = np.zeros((b - a, BANDS), np.uint64)
            for row in range(ROWS):
                keys = mix(keys + found[:, row::ROWS])
            keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
            flat = pa.array(keys.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[a:b], pa.array(np.diff(cuts), pa.int64()),
                 *(pa.array(s.view(np.int64)) for s in sums),
                 pa.array([r.tobytes() for r in found[:, :COMPARED]], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1) * BANDS, pa.int32()), flat)],
                names=["doc_id", "n_shingles", "set_a", "set_b", "registers", "bands"])


def _estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        sides = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, COMPARED)
                 for c in ("registers_a", "registers_b")]
        found = estimate(*sides, *(batch.column(c).to_numpy() for c in ("n_a", "n_b")))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found)],
                                         names=["a", "b", "estimate"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, data, offsets in text_blocks(batch.column("text"), 1 << 20):
            hashes, cuts = shingle_sets(split_words(data, offsets, lower=True))
            raw = [hashes[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[a:b], pa.array(raw, pa.binary())],
                                             names=["doc_id", "shingles"])


def _linked(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two sorted shingle sets are similar enough."""
    at = np.minimum(np.searchsorted(other, one), len(other) - 1)
    shared = int((other[at] == one).sum())
    return 100 * shared >= PERCENT * (len(one) + len(other) - shared)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for left, right in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
            linked.append(_linked(*(np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]
                                         ).filter(pa.array(linked, pa.bool_()))


def _estimated(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs (a, b) of classes that may be similar enough, with their estimate."""
    side = lambda s: classes.select(F.col("doc_id").alias(s), F.col("registers").alias(f"registers_{s}"),
                                    F.col("n_shingles").alias(f"n_{s}"))
    near = pairs.join(side("a"), "a").join(side("b"), "b").where(
        100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b"))
    return (near.mapInArrow(_estimate, "a bigint, b bigint, estimate double")
            .where(F.col("estimate") >= LEAST_ESTIMATE))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    side = lambda s: sets.select(F.col("doc_id").alias(s), F.col("shingles").alias(f"set_{s}"))
    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").mapInArrow(
        _verify, "a bigint, b bigint")


def _apart(buckets: DataFrame, linked: DataFrame) -> DataFrame:
    """band, a and part of the buckets whose classes are not all in one part yet."""
    labelled = (buckets.select("band", "a")
                .join(linked.select(F.col("node").alias("a"), "component"), "a", "left")
                .select("band", "a", F.coalesce("component", "a").alias("part")))
    several = (labelled.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high"))
               .where("low < high").select("band"))
    return labelled.join(several, "band", "left_semi")


def _compare_tile(tile: pa.Table) -> pa.Table:
    """Linked pairs of the two halves of a tile that are in different parts."""
    sides = tile.column("side").to_numpy()
    ids, parts, sizes = (tile.column(c).to_numpy() for c in ("a", "part", "n_shingles"))
    kept = np.frombuffer(b"".join(tile.column("registers").to_pylist()), np.uint16).reshape(-1, COMPARED)
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in tile.column("shingles")]
    left, right = (np.flatnonzero(sides & bit) for bit in (1, 2))
    found = []
    for i in left.tolist():
        with_i = right[(parts[right] != parts[i]) & (ids[right] != ids[i])
                       & (100 * np.minimum(sizes[right], sizes[i]) >= PERCENT * np.maximum(sizes[right], sizes[i]))]
        # At similarity s a share of s registers is equal, so few equal ones end it early.
        with_i = with_i[(kept[with_i] == kept[i]).mean(1) >= LEAST_ESTIMATE]
        found += [(max(ids[i], ids[j]), min(ids[i], ids[j])) for j in with_i.tolist() if _linked(sets[i], sets[j])]
    pairs = np.array(sorted(set(found)), np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _between_parts(apart: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Verified links (a, b) between classes that share a bucket but not a part.

    The classes of a bucket are dealt to slots of about ``TILE`` classes or ``TILE_SHINGLES``, and each
    pair of slots is compared as one tile; so no task holds a whole bucket, and only links become rows.
    """
    classes = (classes.select(F.col("doc_id").alias("a"), "n_shingles", "registers")
               .join(sets.select(F.col("doc_id").alias("a"), "shingles"), "a"))
    slots = (apart.join(classes.select("a", "n_shingles"), "a").groupBy("band").agg(
        F.ceil(F.greatest(F.count("*") / TILE, F.sum("n_shingles") / TILE_SHINGLES)).cast("int").alias("slots")))
    dealt = (apart.join(slots, "band").withColumn("slot", F.pmod(F.xxhash64("a"), "slots").cast("int"))
             .select("*", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("other"))
             .select("band", "a", "part", F.least("slot", "other").alias("low"),
                     F.greatest("slot", "other").alias("high"),
                     F.when(F.col("slot") == F.col("other"), 3).when(F.col("slot") < F.col("other"), 1)
                     .otherwise(2).alias("side")))
    return (dealt.join(classes, "a").groupBy("band", "low", "high").applyInArrow(_compare_tile, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when their shingle sets have a similarity of at least 0.75, and a component
    is named by its smallest id. Documents without words are linked with nothing. Rows that
    repeat an id count as one document for linking and all give a row; rows without an id are left out.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    sketches = staged(texts.mapInArrow(
        _sketch, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, registers binary, "
                 "bands array<bigint>"), "near_duplicates")
    same_set = ["n_shingles", "set_a", "set_b"]
    ids = sketches.where("n_shingles > 0").select("doc_id", *same_set)
    members = ids.join(ids.groupBy(*same_set).agg(F.min("doc_id").alias("class")), same_set)
    members = staged(members.select("doc_id", "class"), "near_duplicates")
    own = members.where("doc_id = class").select("doc_id").distinct()
    classes = sketches.where("n_shingles > 0").join(own, "doc_id", "left_semi").dropDuplicates(["doc_id"])

    keys = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    buckets = staged(keys.join(shared.select("band", "b"), "band").select("band", F.col("doc_id").alias("a"), "b"),
                     "near_duplicates")
    stars = staged(_estimated(buckets.where("a != b").select("a", "b").distinct(), classes), "near_duplicates")

    involved = buckets.select(F.col("a").alias("doc_id")).distinct()
    sets = staged(texts.join(involved, "doc_id", "left_semi").mapInArrow(_sets, "doc_id bigint, shingles binary")
                  .dropDuplicates(["doc_id"]), "near_duplicates")
    # The most promising link of each class first; then only links between parts still apart.
    best = stars.groupBy("a").agg(F.max_by("b", F.struct("estimate", -F.col("b"))).alias("b"))
    links = staged(_verified(best, sets), "near_duplicates")
    part = lambda linked, s: linked.select(F.col("node").alias(s), F.col("component").alias(f"part_{s}"))
    linked = connected_components(links)
    open_stars = (stars.join(part(linked, "a"), "a", "left").join(part(linked, "b"), "b", "left")
                  .where("coalesce(part_a, a) != coalesce(part_b, b)"))
    links = staged(links.union(_verified(open_stars, sets)), "near_duplicates")
    linked = connected_components(links)

    more = _between_parts(staged(_apart(buckets, linked), "near_duplicates"), classes, sets)
    linked = connected_components(links.union(more).union(
        members.select(F.col("doc_id").alias("a"), F.col("class").alias("b"))))
    component = F.coalesce("component", "doc_id")
    return (sketches.select("doc_id", "n_shingles")
            .join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    (component == F.col("doc_id")).alias("kept")))


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all documents of a folder."""
    return near_duplicates(read(spark, folder, "documents", "doc_id", "text"))
