"""From raw documents to packed training sequences, one stage after another.

Each stage is a function of ``(spark, docs, source_dir)``.  Its result is
written as Parquet and read again as the next stage's documents; all stages but
the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.llm import exact_dedup, mixing, packing, quality, simhash
from innledger.llm.common import stored
from innledger.sources.tables import read_source


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Rejects documents that are probably of low quality."""
    return quality.good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Takes documents, some of them twice, until the sources have their target shares."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cuts the documents' token ids into sequences of equal length."""
    return packing.packed(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near-duplicates", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The packed pieces of the ``documents`` table, with their token ids."""
    docs = read_source(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
