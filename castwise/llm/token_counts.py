"""Token counts with a cache keyed by content.

A document's key is the digest of its UTF-8 text together with the digest of the tokenizer file.
Counts that the cache holds are joined; of the texts it lacks, one document of each is encoded,
and its count is appended to the cache. Text is digested as it is, because any other
normalisation could change its tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castwise.functions import join_frequent
from castwise.llm.tables import read, staged
from castwise.session import new_run_dir

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _byte_of() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable character: those that are printable
    in Latin-1 as themselves, the others in order from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


def _plain_byte_bpe(spec: dict) -> bool:
    """Whether the file holds a byte-level BPE whose merges are ordered by token id, without any
    normalisation or white-space rule; then ranks alone give its tokens."""
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    if (model["type"], split.get("type"), spec["normalizer"]) != ("BPE", "ByteLevel", None):
        return False
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    ids = [model["vocab"]["".join(pair)] for pair in pairs]
    special = spec["added_tokens"]
    return (ids == sorted(set(ids)) and split["use_regex"] and not split["add_prefix_space"]
            and not model.get("ignore_merges") and not model.get("dropout")
            and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in special))


@cache
def _counter(path: str):
    """A function from texts to token counts for a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if not _plain_byte_bpe(spec):
        library = tokenizers.Tokenizer.from_file(path)
        return lambda texts: [len(e) for e in library.encode_batch_fast(texts, add_special_tokens=False)]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte_of = _byte_of()
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("counts", pat_str=_PATTERN, mergeable_ranks=ranks,
                                 special_tokens=special)
    return lambda texts: [len(encoding.encode(t, allowed_special="all")) for t in texts]


def _version(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def _cached(spark: SparkSession, folder: str, version: str) -> DataFrame:
    """The cache's counts for one tokenizer; a folder that doesn't exist yet is an empty cache."""
    try:
        counts = spark.read.schema(CACHE_SCHEMA).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        counts = spark.createDataFrame([], CACHE_SCHEMA)
    return counts.where(F.col("tokenizer") == version).select("digest", "n_tokens")


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_folder: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens.

    Special tokens written in a text count as one token, as is the tokenizer library's default;
    none are added. Null texts count as empty. Repeated rows repeat, and other columns are
    ignored. ``tokenizer_file`` must be readable on every executor. Runs may share
    ``cache_folder``; two that run at once may both append a text, which does no harm.
    """
    spark, version = docs.sparkSession, _version(tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays(
                    [part.column("digest"), pa.array(count(part.column("text").to_pylist()), pa.int64())],
                    names=["digest", "n_tokens"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    sizes = staged(texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "token_counts")
    known = _cached(spark, cache_folder, version)
    # Only the texts' digests are grouped; the texts then meet one small row each.
    distinct = staged(sizes.groupBy("digest").agg(F.min("doc_id").alias("one"), F.count("*").alias("copies")),
                      "token_counts")
    misses = distinct.join(known, "digest", "left_anti")
    to_encode = texts.alias("t").join(
        misses.alias("m"), F.expr("t.doc_id <=> m.one AND t.digest = m.digest"), "left_semi")
    new = (to_encode.select("digest", "text").mapInArrow(encode, "digest binary, n_tokens bigint")
           .dropDuplicates(["digest"]))
    new.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_folder)
    counts = _cached(spark, cache_folder, version).dropDuplicates(["digest"])
    counts = distinct.select("digest", "copies").join(counts, "digest")
    return join_frequent(sizes, counts, ["digest"], sizes.count()).select("doc_id", "n_bytes", "n_tokens")


def documents_token_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None,
                           limit: int = 512, cache_folder: str | None = None) -> DataFrame:
    """Token counts of every document, and whether they exceed a context of ``limit`` tokens.

    Without ``cache_folder`` the run starts a cache of its own, so every text is encoded.
    """
    counts = count_tokens(read(spark, folder, "documents", "doc_id", "text"),
                          tokenizer_file or default_tokenizer(),
                          cache_folder or new_run_dir(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
