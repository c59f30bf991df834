"""From raw documents to packed training sequences.

Five stages, each over all documents that the one before it kept: drop low quality, drop exact
copies, keep one document of each near-duplicate group, mix the sources to their weights, pack
into windows. ``run`` writes each stage's result as Parquet under ``spark.checkpoint.dir`` and
starts the next one from there, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epochal.llm import exact, mixing, near, packing, quality
from epochal.llm.scratch import Scratch

#: Documents that score less are dropped.
LEAST_QUALITY = 0.3
#: Weights of the sources in order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, learned from the labelled ones, finds poor."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").selectExpr("doc_id", "quality as label")
    return quality.keep_good(docs, quality.fit_quality(docs, labels), LEAST_QUALITY)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are 80 % alike."""
    return near.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that the sources' shares follow their weights."""
    return mixing.mix_sources(docs, mixing.repeating(*SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into windows."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a dataset folder; returns the packed pieces."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (name, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, sf_dir), f"{k}-{name.replace(' ', '-')}")
    return docs
