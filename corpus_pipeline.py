"""The corpus pipeline: raw documents in, packed training sequences out.

Each stage reads the documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import dedup, leaks, packing, quality, secrets
from paddock.llm.jobs import vocabulary
from paddock.llm.tables import read_table, stored


def well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.judge(docs, docs.columns).where("quality.kept").select("row.*")


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of exact and near copies: the one with the smallest id."""
    return dedup.one_of_each(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return leaks.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets; every document stays, and ``n_chars`` follows its text."""
    masked = docs.withColumn("text", secrets.masked(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences of 2048."""
    return packing.pack(packing.token_pieces(docs, vocabulary()), docs.count())


STAGES = [
    ("quality rules", well_formed),
    ("near duplicates", distinct),
    ("decontamination", decontaminated),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each stage's result is written once."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
