"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into pre-tokens, and each distinct pre-token of a block is looked up in two tiers:
a minimal perfect hash over the vocabulary resolves those that are a token themselves; the others
are merged from single bytes with a heap over a linked list. The rank file is the ``.tiktoken``
format: one token in Base64 and its rank per line.

The pre-token pattern is::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

It is applied as array operations on character classes (see ``pre_token_starts``).
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castwise.llm.tables import read
from castwise.llm.words import hash_spans, mix, text_blocks

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
# A worker remembers the pre-tokens it merged lately: between one and two times this many.
REMEMBERED = 120_000
# Bytes of text encoded at once.
BLOCK = 1 << 20

OTHER, LETTER, NUMBER, SPACE = range(4)
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@cache
def character_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER)
                      for c in range(sys.maxunicode + 1)], dtype=np.uint8)
    table[_WHITE_SPACE] = SPACE
    return table


def pre_token_starts(chars: np.ndarray, new_text: np.ndarray) -> np.ndarray:
    """Whether a pre-token starts at each character.

    ``chars`` are code points of consecutive texts and ``new_text`` marks where a text starts.
    """
    n = len(chars)
    kind = character_classes()[chars]
    space = kind == SPACE
    start = new_text.copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white-space character before a word stands alone, or joins the word if a blank.
    start[:-1] |= space[:-1] & ~space[1:] & ~new_text[1:]
    start[1:] &= space[1:] | (chars[:-1] != 0x20) | new_text[1:]
    # An apostrophe that starts a pre-token takes s, t, m, d, re, ve or ll along.
    at = np.flatnonzero(start[:-1] & (chars[:-1] == ord("'")) & ~new_text[1:])
    if len(at):
        one = chars[at + 1]
        after = np.minimum(at + 2, n - 1)
        two = np.where((at + 2 < n) & ~new_text[after], chars[after], 0)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = (((one == ord("r")) | (one == ord("v"))) & (two == ord("e"))
                | (one == ord("l")) & (two == ord("l")))
        start[at[short | long] + 1] = False
        behind = np.concatenate([at[short] + 2, at[long] + 3])
        start[behind[behind < n]] = True
    return start


class PerfectHash:
    """A minimal perfect hash from n distinct 64-bit keys to the slots 0 to n - 1.

    Each level is a bit array. A key that has a bit of the level to itself is placed there, and
    the others go on to the next level. The slot of a key is the number of set bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.keys = np.zeros(len(keys), np.uint64)
        left, placed = keys, 0
        while len(left):
            at = self._places(left, len(self.levels), 2 * len(left))
            taken = np.bincount(at, minlength=2 * len(left)) == 1
            self.levels.append((taken, placed + np.cumsum(taken) - 1))
            placed += int(taken.sum())
            left = left[~taken[at]]
        self.keys[self.find(keys)] = keys

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
        return (mix(keys + seed) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; for a key that was not given, any slot."""
        slots = np.zeros(len(keys), np.int64)
        left = np.arange(len(keys))
        for level, (taken, rank) in enumerate(self.levels):
            at = self._places(keys[left], level, len(taken))
            found = taken[at]
            slots[left[found]] = rank[at[found]]
            left = left[~found]
        return slots


class Encoder:
    """Encodes and decodes by the ranks of one vocabulary file."""

    def __init__(self, lines: list[bytes]):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokens, ids = list(self.ranks), list(self.ranks.values())
        ends = np.cumsum([len(t) for t in tokens])
        starts = np.r_[0, ends[:-1]]
        # Where each id's bytes are, for decoding.
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_start, self.token_size = np.zeros((2, max(ids) + 1), np.int64)
        self.token_start[ids], self.token_size[ids] = starts, ends - starts
        hashes = hash_spans(self.token_bytes, starts, ends)
        self.whole = PerfectHash(hashes)
        self.slot_rank = np.zeros(len(tokens), np.int64)
        self.slot_rank[self.whole.find(hashes)] = ids
        self.merged: dict[bytes, list[int]] = {}
        self.older: dict[bytes, list[int]] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Merge single bytes, always the pair of lowest rank and of those the leftmost."""
        rank_of, n = self.ranks.get, len(piece)
        end = list(range(1, n + 1))   # of the part that starts here
        before = list(range(-1, n))   # start of the part before the one that starts here
        # Rank of the part that starts here joined with the next; None if that is no token.
        joined = [rank_of(piece[i:i + 2]) for i in range(n - 1)] + [None]
        heap = [r * n + i for i, r in enumerate(joined) if r is not None]
        heapify(heap)
        while heap:
            rank, i = divmod(heappop(heap), n)
            if joined[i] != rank:
                continue  # one of the two parts has grown since
            middle = end[i]
            stop = end[i] = end[middle]
            joined[middle] = joined[i] = None
            if stop < n:
                before[stop] = i
                joined[i] = r = rank_of(piece[i:end[stop]])
                if r is not None:
                    heappush(heap, r * n + i)
            if i:
                left = before[i]
                joined[left] = r = rank_of(piece[left:stop])
                if r is not None:
                    heappush(heap, r * n + left)
        out, i = [], 0
        while i < n:
            out.append(self.ranks[piece[i:end[i]]])
            i = end[i]
        return out

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of consecutive UTF-8 texts, and the offset of each text's ids."""
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        new_text = np.zeros(len(data) + 1, dtype=bool)
        new_text[offsets] = True
        starts = at[pre_token_starts(chars, new_text[at])]
        ends = np.r_[starts[1:], len(data)]
        hashes, example, which = np.unique(hash_spans(data, starts, ends), return_index=True,
                                           return_inverse=True)
        slots = self.whole.find(hashes)
        hit = self.whole.keys[slots] == hashes
        ids = [[r] for r in self.slot_rank[slots].tolist()]
        raw = data.tobytes()
        if len(self.merged) > REMEMBERED:
            self.merged, self.older = {}, self.merged
        missing = np.flatnonzero(~hit)
        for k, s, e in zip(missing.tolist(), starts[example[missing]].tolist(),
                           ends[example[missing]].tolist(), strict=True):
            piece = raw[s:e]
            found = self.merged.get(piece)
            if found is None:
                found = self.merged[piece] = self.older.get(piece) or self.merge(piece)
            ids[k] = found
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, int(counts.sum()))
        first = np.cumsum(counts) - counts
        each = counts[which]
        stops = np.cumsum(each)
        out = flat[np.repeat(first[which] - (stops - each), each) + np.arange(stops[-1])]
        upto = np.r_[0, stops]
        return out, upto[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of consecutive texts' ids, and the offset of each text's bytes."""
        sizes = self.token_size[ids]
        upto = np.r_[0, np.cumsum(sizes)]
        at = np.repeat(self.token_start[ids] - upto[:-1], sizes) + np.arange(upto[-1])
        return self.token_bytes[at], upto[offsets]


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)


@cache
def _encoder(path: str) -> Encoder:
    with open(path, "rb") as file:
        return Encoder(file.readlines())


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and ``ids``, the tokens of the whole text.

    ``rank_file`` must be readable on every executor. Null and empty texts give an empty array,
    repeated rows repeat, and other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(rank_file)
        for batch in batches:
            for a, b, data, offsets in text_blocks(batch.column("text"), BLOCK):
                ids, upto = encoder.encode(data, offsets)
                lists = pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[a:b], lists],
                                                 names=["doc_id", "ids"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, ids array<int>")


def decode(tokens: DataFrame, rank_file: str) -> DataFrame:
    """Replace the column ``ids`` by ``bytes``, the UTF-8 text that the ids stand for, and any ``bytes`` there was."""
    kept = [f for f in tokens.schema.fields if f.name not in ("ids", "bytes")]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(rank_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lists = part.column("ids")
                # Null lists have no ids.
                upto = np.r_[0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]
                data, offsets = encoder.decode(lists.flatten().to_numpy(), upto)
                texts = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), texts.cast(pa.binary())],
                                                 names=[*names, "bytes"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["bytes binary"])
    return tokens.mapInArrow(run, schema)


def documents_round_trip(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text for every document."""
    path = rank_file or default_ranks()
    tokens = encode(read(spark, folder, "documents", "doc_id", "text"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), "ids")
    return decode(tokens, path).select("doc_id", "n_tokens", "ids_sha256",
                                       F.sha2("bytes", 256).alias("decoded_sha256"))
