"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns those that
stay; the last one packs them. Every stage's result is written as Parquet and
read back, so a lost executor or a restart never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.exact_dedup import drop_copies
from tessera.llm.near_dedup import drop_near_copies
from tessera.llm.packing import pack_documents
from tessera.llm.quality import drop_poor
from tessera.llm.tables import documents, labels, written
from tessera.llm.toxicity import drop_toxic


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose severity grade is likelier 0 than any other."""
    return drop_toxic(docs, labels(spark, sf_dir))


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier of good than of poor quality."""
    return drop_poor(docs, labels(spark, sf_dir))


def reject_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return drop_copies(docs)


def reject_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class of near-duplicates."""
    return drop_near_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every remaining document in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("quality", reject_poor),
    ("exact dedup", reject_copies),
    ("near dedup", reject_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
