"""Anchors: positions that texts choose by their content, so equal passages choose equal ones.

Every window of consecutive word n-grams has its n-gram with the smallest hash (its minimiser) as
anchor. Passages that are equal over a window share that anchor, wherever they stand in a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castwise.llm.words import Words, shingle_hashes, split_words, text_blocks


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` consecutive values."""
    done = 1
    while done < width and len(values):
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def window_anchors(words: Words, size: int, gram: int) -> np.ndarray:
    """For each word, the anchor of the window of ``size`` words that starts there; 0 if none does."""
    out = np.zeros(len(words.hashes), np.uint64)
    found = sliding(shingle_hashes(words.hashes, gram) | np.uint64(1), size - gram + 1, np.minimum)
    out[:len(found)] = found
    for back in range(1, size):  # windows that would reach into the next text
        at = words.first[1:] - back
        out[at[at >= words.first[:-1]]] = 0
    return out


def _asks(anchors: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which anchors several of these texts have, and a part for each row that spreads those.

    One text asks for all others that share an anchor with it, and is in part 0 with the anchors of single texts.
    """
    order = np.lexsort((owner, anchors))
    new = np.r_[True, anchors[order][1:] != anchors[order][:-1]][:len(order)]
    cuts = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    several = owner[order][np.r_[cuts[1:], len(order)] - 1] != owner[order][cuts]
    shared, part = np.zeros(len(order), bool), np.zeros(len(order), np.int32)
    shared[order] = several[group]
    part[order] = np.where(several[group] & ~new, 1 + np.arange(len(order)) % 9973, 0)
    return shared, part


def shared_anchors(texts: DataFrame, size: int, gram: int) -> DataFrame:
    """doc_id and ``anchors``: per document, those that other documents have as well."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for a, b, data, offsets in text_blocks(batch.column("text")):
                words = split_words(data, offsets)
                found = window_anchors(words, size, gram)
                owner = np.repeat(ids[a:b], np.diff(words.first))
                kept = np.flatnonzero(found)
                kept = kept[np.r_[True, (found[kept][1:] != found[kept][:-1])
                                  | (owner[kept][1:] != owner[kept][:-1])][:len(kept)]]
                shared, part = _asks(found[kept], owner[kept])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[kept].view(np.int64)), pa.array(owner[kept]), pa.array(shared), pa.array(part)],
                    names=["anchor", "doc_id", "shared", "part"])

    keys = texts.select("doc_id", "text").mapInArrow(run, "anchor bigint, doc_id bigint, shared boolean, part int")
    # An anchor of very many texts has few rows in part 0, as most are known to be shared already.
    alike = Window.partitionBy("anchor", "part")
    found = keys.select("doc_id", "anchor", (F.col("shared") | F.max("shared").over(alike) | (
        F.min("doc_id").over(alike) < F.max("doc_id").over(alike))).alias("shared")).where("shared")
    return found.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))


def each_text(texts: DataFrame, anchors: DataFrame, schema: str,
              rows: Callable[[Words, np.ndarray], list], size: int, gram: int) -> DataFrame:
    """Rows made from each text that has shared anchors, with the other columns of ``texts``.

    ``rows`` gets the text's words, and per word the anchor of the window that starts there, 0 if it is not
    shared. It returns the columns of ``schema``.
    """
    keys = [c for c in texts.columns if c != "text"]
    names = keys + [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                for _, _, data, offsets in text_blocks(batch.column("text")[at:at + 1]):
                    words = split_words(data, offsets)
                    found = window_anchors(words, size, gram)
                    known = np.sort(batch.column("anchors")[at].values.to_numpy().view(np.uint64))
                    place = np.minimum(np.searchsorted(known, found), len(known) - 1)
                    found[known[place] != found] = 0
                    made = rows(words, found)
                    if len(made[0]):
                        owner = [pa.repeat(batch.column(c)[at], len(made[0])) for c in keys]
                        yield pa.RecordBatch.from_arrays(owner + [pa.array(c) for c in made], names=names)

    kinds = [f"{name} {kind}" for name, kind in texts.select(*keys).dtypes]
    return texts.join(anchors, "doc_id").select(*keys, "text", "anchors").mapInArrow(run, ", ".join([*kinds, schema]))
