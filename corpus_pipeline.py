"""Preparation of a training corpus, from raw documents to sampled subword pieces.

Each stage reads what the one before it wrote, so a run that breaks off loses
no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.llm.decontamination import drop_leaks
from meterline.llm.identifiers import redact
from meterline.llm.near_duplicates import drop_near_duplicates
from meterline.llm.quality import keep_quality
from meterline.llm.store import materialize
from meterline.llm.subword_sampling import default_pieces, sample_segmentations


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents like those labelled good and not toxic."""
    return keep_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal identifiers, disguised ones too."""
    return redact(docs)


def subwords(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled segmentations of each text into subword pieces, without replacement."""
    return sample_segmentations(docs, default_pieces())


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("identifiers", identifiers),
    ("subwords", subwords),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last stage's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
