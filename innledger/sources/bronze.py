"""Bronze tables: one JSON payload per source line inside a fixed envelope.

A bronze table is a Parquet folder partitioned by its period column.  Loads
replace whole periods, so reloading a period is idempotent and an empty
batch leaves the period empty.  A compaction writes the whole table anew beside
the old files; readers see it once it is complete.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from innledger import storage
from innledger.functions.payload import canonical_json, record_hash
from innledger.operators.clean import latest_per_key

log = logging.getLogger(__name__)

HOUSING_BRONZE = StructType([
    StructField("period_date", DateType()),
    StructField("source_url", StringType()),
    StructField("source_file", StringType()),
    StructField("raw_json", StringType()),
    StructField("record_hash", StringType()),
    StructField("ingested_at", TimestampNTZType()),
])

#: Per load and period: the lines read, those dropped as repeats, and the rows loaded.
LOAD_REPORT = StructType([
    StructField("period", DateType()),
    StructField("lines_read", LongType()),
    StructField("lines_dropped", LongType()),
    StructField("rows_loaded", LongType()),
])

TAX_BRONZE = StructType([
    StructField("period_quarter", DateType()),
    StructField("which", StringType()),
    StructField("source_url", StringType()),
    StructField("source_file", StringType()),
    StructField("raw_json", StringType()),
    StructField("record_hash", StringType()),
    StructField("ingested_at", TimestampNTZType()),
])


def envelope(cells: DataFrame, payload: Mapping[str, str], schema: StructType,
             values: Mapping[str, Column], carry: Sequence[str] = ()) -> DataFrame:
    """Wrap source lines as bronze rows.

    ``payload`` maps each source header to the column holding its cell; the
    cells become ``raw_json`` (see :func:`canonical_json`) and its SHA-256
    ``record_hash``.  ``values`` gives the other envelope columns (period,
    provenance, load time) as expressions; ``carry`` names further columns to keep.
    """
    raw = canonical_json({h: F.col(f"`{c}`") for h, c in payload.items()})
    rows = cells.select(*[v.alias(k) for k, v in values.items()], raw.alias("raw_json"), *carry)
    rows = rows.withColumn("record_hash", record_hash("raw_json"))
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *carry)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to a declared schema (missing columns become NULL)."""
    return df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def newest_records(bronze: DataFrame, period: str) -> DataFrame:
    """Newest row per period and record hash (what a replacing merge keeps).

    Rows tied on load time share their payload; the least source URL, then
    source file, is kept so reruns give the same table.
    """
    return latest_per_key(bronze, [period, "record_hash"],
                          ["ingested_at", F.col("source_url").asc(), F.col("source_file").asc()])


class BronzeTable:
    """A period-partitioned bronze table at ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, period: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.period = period

    def ensure(self) -> None:
        """Create the table folder if missing; existing data is kept."""
        storage.ensure_table(self.spark, self.path, self.schema, partition_by=self.period)

    @property
    def _compacted(self) -> storage.VersionedTable:
        return storage.VersionedTable(self.spark, f"{self.path}/_compacted")

    @property
    def files(self) -> str:
        """The folder that holds the table's rows now: that of the newest complete compaction, if any."""
        return self._compacted.latest() or self.path

    def read(self) -> DataFrame:
        return storage.read_partitioned(self.spark, self.files, self.schema)

    def compact(self, rows: DataFrame | None = None) -> None:
        """Keep the newest row per period and record hash, in place.

        The compacted table takes the old one's place when it is complete: a
        failed run changes nothing, and whoever reads the old files goes on
        undisturbed.  Loads have to wait meanwhile, as a period replaced after
        the start would be lost.  ``rows`` are the table's rows if they are
        stored elsewhere.
        """
        newest = newest_records(conform(self.read() if rows is None else rows, self.schema), self.period)
        self._compacted.write(storage.spread_by(newest, self.period, "record_hash"), partition_by=[self.period])

    def report_load(self, staged: DataFrame, copies: str) -> dict:
        """Note how many lines a load read and dropped, from the number of copies each staged row stands for; rows loaded by period."""
        counts = staged.groupBy(F.col(self.period).alias("period")).agg(
            F.sum(copies).alias("lines_read"), (F.sum(copies) - F.count("*")).alias("lines_dropped"), F.count("*").alias("rows_loaded"))
        rows = counts.collect()  # a row per period
        for r in rows:
            log.info("%s %s: %d lines read, %d dropped as repeats, %d rows loaded", self.path, *r)
        self.spark.createDataFrame(rows, LOAD_REPORT).coalesce(1).write.mode("append").parquet(f"{self.path}/_loads")
        return {r["period"]: r["rows_loaded"] for r in rows}

    def load_reports(self) -> DataFrame:
        """What every load so far has read, dropped and loaded."""
        return self.spark.read.schema(LOAD_REPORT).parquet(f"{self.path}/_loads")

    def scan_period(self, value) -> DataFrame:
        """Rows of one period; the filter prunes the other partitions."""
        return self.read().where(F.col(self.period) == F.lit(value))

    def replace_period(self, batch: DataFrame, value) -> None:
        storage.replace_partition(conform(batch, self.schema), self.files, self.period, value)

    def replace_periods(self, batch: DataFrame) -> None:
        """Replace every period present in ``batch`` in one write."""
        storage.replace_partitions(conform(batch, self.schema), self.files, self.period)

    def seed(self, rows: DataFrame) -> None:
        """Write ``rows`` as the table's whole content."""
        (storage.spread_by(conform(rows, self.schema), self.period, "record_hash").write.mode("overwrite")
         .partitionBy(self.period).parquet(self.path))
