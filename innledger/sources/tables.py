"""Source tables of the warehouse, each a Parquet table in a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def source_path(source_dir: str, name: str) -> str:
    """Where table ``name`` lies: ``<source_dir>/<name>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a source folder."""
    return spark.read.parquet(source_path(source_dir, name))
