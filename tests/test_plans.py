import datetime as dt

from innledger import storage
from innledger.plans import gold, metrics, silver
from innledger.sources.bronze import HOUSING_BRONZE, BronzeTable
from innledger.sources.tables import read_source


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_silver_parses_each_payload_once(spark, small):
    for df in (silver.stg_housing_accommodation(read_source(spark, small, "housing_raw")),
               silver.stg_tax_company_quarter(read_source(spark, small, "tax_raw"))):
        plan = optimized(df)
        assert plan.count("from_json") == 1
        assert physical(df).count("FileScan parquet") == 1


def test_facts_use_equi_joins_and_no_python(spark, small):
    w = gold.Warehouse(spark, small)
    for df in (w.fact_company, w.fact_accommodation,
               metrics.turnover_per_bed_by_type(w.fact_accommodation, w.fact_company, w.dim_accommodation)):
        df.count()
        plan = physical(df)
        for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan


def test_bronze_scans_only_columns_it_needs(spark, small):
    w = gold.Warehouse(spark, small)
    plan = physical(w.fact_accommodation)
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "raw_json" in line]
    assert scans and all("source_url" not in s and "record_hash" not in s for s in scans)


def test_period_scan_prunes_partitions(spark, small):
    table = BronzeTable(spark, storage.scratch_path(spark, "test/pruning"), HOUSING_BRONZE, "period_date")
    table.seed(read_source(spark, small, "housing_raw"))
    plan = physical(table.scan_period(dt.date(2025, 1, 1)))
    assert "PartitionFilters: [isnotnull(period_date" in plan and "2025-01-01" in plan
