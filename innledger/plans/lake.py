"""The lake copy of bronze tax: an append-only table that only gains new hashes.

A quarter is mirrored by appending the bronze rows whose record hash the lake
does not hold in any period (a distributed anti-join, never a set of hashes
on the driver).  Lake rows are never updated or deleted, so rerunning a
mirror appends nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger import storage
from innledger.operators.relate import anti_join
from innledger.sources.bronze import TAX_BRONZE, conform
from innledger.sources.tables import read_source

LAKE_SCHEMA = TAX_BRONZE


def ensure_lake(spark: SparkSession, lake_path: str, seed: DataFrame | None = None) -> None:
    """Create the lake table if missing (optionally from ``seed`` rows); keep existing data."""
    if storage.path_exists(spark, lake_path):
        return
    rows = seed if seed is not None else spark.createDataFrame([], LAKE_SCHEMA)
    conform(rows, LAKE_SCHEMA).write.mode("overwrite").parquet(lake_path)


def read_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    return spark.read.schema(LAKE_SCHEMA).parquet(lake_path)


def new_rows(bronze: DataFrame, lake: DataFrame) -> DataFrame:
    """Bronze rows whose hash the lake holds in no period, conformed to the lake schema."""
    return conform(anti_join(bronze, lake.where(F.col("record_hash").isNotNull()), ["record_hash"]), LAKE_SCHEMA)


def mirror_quarter(spark: SparkSession, bronze: DataFrame, lake_path: str, period: dt.date) -> DataFrame:
    """Append quarter ``period``'s new-hash bronze rows to the lake; return them.

    The batch is staged first, so the returned rows are exactly the rows
    appended (the anti-join would find nothing once they are in the lake).
    """
    ensure_lake(spark, lake_path)
    batch = new_rows(bronze.where(F.col("period_quarter") == F.lit(period)), read_lake(spark, lake_path))
    staged = storage.write_and_read(batch, storage.scratch_path(spark, "staging/lake"))
    staged.write.mode("append").parquet(lake_path)
    return staged


def mirror_tax_to_lake_job(spark: SparkSession, source_dir: str, period: dt.date | None = None,
                           root: str | None = None) -> DataFrame:
    """Mirror one bronze tax quarter (default: the newest) into a lake seeded from the stored lake."""
    bronze = read_source(spark, source_dir, "tax_raw")
    p = period or storage.max_value(bronze, "period_quarter")
    lake_path = storage.scratch_path(spark, "lake/tax_bronze", root)
    ensure_lake(spark, lake_path, seed=read_source(spark, source_dir, "tax_lake"))
    return mirror_quarter(spark, bronze, lake_path, p)


def publish_lake_table(spark: SparkSession, bronze: DataFrame, seed: DataFrame, namespace: str, table: str = "tax_bronze",
                       root: str | None = None) -> DataFrame:
    """Bring the named lake table up to date with all of bronze tax, and return it read by its name.

    A missing namespace or table is created, the table with ``seed``'s rows; an
    existing one keeps its own.  A hash that it lacks comes in with all rows of
    the earliest quarter that has it, as if the quarters were mirrored in
    order.  Rows without a hash match nothing, so those of bronze stay out and a
    second run adds no row.
    """
    folder = storage.table_path(spark, f"catalog/{namespace}", root)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{folder}'")
    name = f"`{namespace}`.`{table}`"
    conform(seed, LAKE_SCHEMA).write.format("parquet").mode("ignore").saveAsTable(name)
    fresh = storage.stored(new_rows(bronze.where(F.col("record_hash").isNotNull()), spark.table(name)), "lake-new-rows")
    first = fresh.groupBy(F.col("record_hash").alias("_hash")).agg(F.min("period_quarter").alias("_first"))
    batch = fresh.join(first, (F.col("record_hash") == F.col("_hash")) & (F.col("period_quarter") == F.col("_first")))
    batch.select(*LAKE_SCHEMA.fieldNames()).write.insertInto(name)
    return spark.table(name)


def publish_lake_table_job(spark: SparkSession, source_dir: str, namespace: str | None = None, root: str | None = None) -> DataFrame:
    """The named lake table over the stored lake and all of bronze tax; by default in a namespace of its own for each run."""
    return publish_lake_table(spark, read_source(spark, source_dir, "tax_raw"), read_source(spark, source_dir, "tax_lake"),
                              namespace or f"lake_{uuid.uuid4().hex[:12]}", root=root)


# ---- reference SQL (DuckDB, source tables registered as views by name) ----

MIRROR_TAX_TO_LAKE_SQL = """
SELECT period_quarter, which, source_url, source_file, raw_json, record_hash, ingested_at
FROM tax_raw
WHERE period_quarter = (SELECT max(period_quarter) FROM tax_raw)
  AND (record_hash IS NULL OR record_hash NOT IN (SELECT record_hash FROM tax_lake WHERE record_hash IS NOT NULL))
"""

PUBLISH_LAKE_TABLE_SQL = """
SELECT period_quarter, which, source_url, source_file, raw_json, record_hash, ingested_at FROM tax_lake
UNION ALL
SELECT period_quarter, which, source_url, source_file, raw_json, record_hash, ingested_at FROM tax_raw r
WHERE record_hash NOT IN (SELECT record_hash FROM tax_lake WHERE record_hash IS NOT NULL)
  AND period_quarter = (SELECT min(period_quarter) FROM tax_raw f WHERE f.record_hash = r.record_hash)
"""
