"""A corpus pipeline: from raw documents to token ids.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet before the
next stage reads it. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castwise.llm import bpe, quality
from castwise.llm.decontamination import drop_contaminated
from castwise.llm.exact_dedup import drop_exact_duplicates
from castwise.llm.near_dedup import near_duplicates
from castwise.llm.tables import read, staged
from castwise.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = quality.fit_quality(docs, read(spark, folder, "labels", "doc_id", "quality"))
    score = "quality_score"
    while score in docs.columns:
        score += "_"
    return quality.score_quality(docs, model, score_col=score).where(F.col(score) >= quality.REJECTED).drop(score)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def keep_one_of_near(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read(spark, folder, "benchmark", "item_id", "text"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode(docs, bpe.default_ranks())


STAGES = [
    ("quality", keep_good),
    ("exact_duplicates", keep_distinct),
    ("near_duplicates", keep_one_of_near),
    ("decontamination", keep_uncontaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"pipeline_{name}")
    return docs
