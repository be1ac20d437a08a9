"""Streaming mirror of bronze tax into the lake.

Bronze tax is read as a stream of appended files with a declared schema.
Each micro-batch appends the rows whose record hash the lake does not hold
yet (one row per new hash).  The stream keeps a checkpoint, so a stopped job
resumes where it left off; a replayed batch appends nothing because its
hashes are then already in the lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger import storage
from innledger.plans.lake import LAKE_SCHEMA, ensure_lake, new_rows, read_lake
from innledger.sources.bronze import TAX_BRONZE
from innledger.sources.tables import read_source


def append_new_hashes(lake_path: str):
    """``foreachBatch`` function: append a batch's new-hash rows to the lake."""

    def run(batch: DataFrame, _epoch: int) -> None:
        spark = batch.sparkSession
        named = batch.where(F.col("record_hash").isNotNull())
        # stored first, so that Spark knows their size: a small batch is broadcast and the lake is not shuffled
        hashes = storage.write_and_read(named.select("record_hash").distinct(), storage.scratch_path(spark, "staging/mirror"))
        known = read_lake(spark, lake_path).join(hashes, "record_hash", "left_semi")
        fresh = new_rows(named, known)
        one_per_hash = fresh.dropDuplicates(["record_hash"])
        one_per_hash.write.mode("append").parquet(lake_path)

    return run


def run_mirror(spark: SparkSession, bronze_path: str, lake_path: str, checkpoint: str,
               bytes_per_batch: int = 10 << 30) -> None:
    """Process every bronze file not yet seen, then stop (``availableNow``).

    Every batch looks through the lake once, so batches are large; one takes
    at least one file.
    """
    ensure_lake(spark, lake_path)
    stream = (spark.readStream.schema(TAX_BRONZE).option("maxBytesPerTrigger", bytes_per_batch)
              .option("basePath", bronze_path).parquet(bronze_path))
    query = (stream.writeStream.foreachBatch(append_new_hashes(lake_path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def incremental_mirror_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream the stored bronze tax into a lake seeded from the stored lake.

    Returns the rows the stream appended: one per record hash the initial
    lake did not hold.
    """
    run = storage.scratch_path(spark, "streams/incremental_mirror", root)
    bronze_path, lake_path, checkpoint = f"{run}/bronze", f"{run}/lake", f"{run}/checkpoint"
    bronze = read_source(spark, source_dir, "tax_raw")
    storage.spread_by(bronze, "period_quarter", "record_hash").write.partitionBy("period_quarter").parquet(bronze_path)
    initial = read_source(spark, source_dir, "tax_lake")
    ensure_lake(spark, lake_path, seed=initial)
    run_mirror(spark, bronze_path, lake_path, checkpoint)
    lake = read_lake(spark, lake_path).where(F.col("record_hash").isNotNull())  # the stream appends no row without one
    return lake.join(initial.select("record_hash").where(F.col("record_hash").isNotNull()), "record_hash",
                     "left_anti").select(*LAKE_SCHEMA.fieldNames())
