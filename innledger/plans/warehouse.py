"""The whole monthly and quarterly flow as one job.

1. landed register and tax lines are loaded into bronze (every landed
   period replaced in one overwrite, each gated);
2. new tax hashes are mirrored to the lake;
3. silver is built from the new bronze and written once;
4. the company and property histories take a snapshot at the run time;
5. gold is built from silver and the new histories and written once;
6. the data tests run and their report is stored with the run time;
7. every audience gets its published tables.

Each layer is written and read back, so later steps read stored tables
rather than recomputing the plan that built them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innledger import storage
from innledger.plans import lake, loads, publish, quality, silver, snapshots
from innledger.plans.gold import Warehouse
from innledger.sources.tables import read_source


def mirror_all(spark: SparkSession, bronze: DataFrame, lake_path: str) -> int:
    """Mirror every bronze quarter in one pass, as mirroring the quarters in order would.

    A new hash seen in several quarters is appended from its first quarter
    only (with all of that quarter's rows carrying it).
    """
    lake.ensure_lake(spark, lake_path)
    fresh = lake.new_rows(bronze, lake.read_lake(spark, lake_path))
    first = F.min("period_quarter").over(Window.partitionBy("record_hash"))
    batch = fresh.withColumn("_first", first).where(F.col("period_quarter") == F.col("_first")).drop("_first")
    staged = storage.write_and_read(batch, storage.scratch_path(spark, "staging/lake_all"))
    staged.write.mode("append").parquet(lake_path)
    return staged.count()


def build_warehouse(spark: SparkSession, source_dir: str, run_time: dt.datetime, root: str | None = None
                    ) -> DataFrame:
    """Run every step; return (step, table, row_count) for what was written."""
    base = storage.warehouse_root(spark, root)
    summary: list[tuple[str, str, int]] = []

    housing_bronze = loads.backfill_housing(spark, read_source(spark, source_dir, "housing_extract"),
                                            f"{base}/bronze/housing_raw",
                                            start=read_source(spark, source_dir, "housing_raw"))
    tax_bronze = loads.backfill_tax(spark, read_source(spark, source_dir, "tax_extract"), f"{base}/bronze/tax_raw",
                                    start=read_source(spark, source_dir, "tax_raw"))
    lake_path = f"{base}/lake/tax_bronze"
    lake.ensure_lake(spark, lake_path, seed=read_source(spark, source_dir, "tax_lake"))
    summary.append(("mirror", "tax_lake", mirror_all(spark, tax_bronze, lake_path)))

    company_table = storage.VersionedTable(spark, f"{base}/history/company_history")
    property_table = storage.VersionedTable(spark, f"{base}/history/property_history")
    company_hist = company_table.read() or read_source(spark, source_dir, "company_history")
    property_hist = property_table.read() or read_source(spark, source_dir, "property_history")

    silver_w = Warehouse(spark, source_dir, base + "/silver_run", materialize=(
        "stg_housing_accommodation", "stg_housing_features", "stg_tax_company_quarter"),
        tables={"housing_raw": housing_bronze, "tax_raw": tax_bronze})
    current = silver.stg_company_latest(silver_w.stg_tax, silver_w.stg_housing)
    new_company = company_table.write(snapshots.company_snapshot(company_hist, current, run_time),
                                      sort_by=["registry_code", "valid_from"])
    new_property = property_table.write(snapshots.accommodation_snapshot(property_hist, silver_w.stg_housing,
                                                                         run_time))

    # only publication reads the bridge, and writes it
    w = Warehouse(spark, source_dir, base + "/gold_run", materialize=tuple(t for t in publish.GOLD_TABLES if t != "bridge_accommodation_feature"),
                  tables={"housing_raw": housing_bronze, "tax_raw": tax_bronze,
                          "company_history": new_company, "property_history": new_property})
    w.reuse(stg_housing=silver_w.stg_housing, stg_features=silver_w.stg_features, stg_tax=silver_w.stg_tax)
    report = quality.gold_dq_report(w).collect()
    stored = spark.createDataFrame(report, "check_name string, failures bigint, severity string, status string")
    stored.withColumn("run_time", F.lit(run_time).cast("timestamp_ntz")).write.mode("append").parquet(
        f"{base}/quality/gold_dq_report")
    published = publish.publish_for_audience(spark, w, root=base).collect()

    summary += [("bronze", "housing_raw", housing_bronze.count()), ("bronze", "tax_raw", tax_bronze.count()),
                ("history", "company_history", new_company.count()),
                ("history", "property_history", new_property.count())]
    summary += [("quality", r["check_name"], r["failures"]) for r in report]
    summary += [(f"publish:{r['audience']}", r["table_name"], r["row_count"]) for r in published]
    return spark.createDataFrame(summary, "step string, table_name string, row_count bigint")


def build_warehouse_job(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None,
                        root: str | None = None) -> DataFrame:
    """Build the warehouse from a folder of source tables into a fresh root (default run time: now)."""
    target = root or storage.scratch_path(spark, "warehouse")
    when = run_time or dt.datetime.now().replace(microsecond=0)
    return build_warehouse(spark, source_dir, when, target)
