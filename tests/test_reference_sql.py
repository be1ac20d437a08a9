import datetime as dt
import decimal
import os

import duckdb
import pytest

from innledger.plans import audits, catalog, gold, lake, loads, metrics, publish, quality, silver, snapshots
from innledger.sources.tables import read_source
from innledger.streaming import misread

TABLES = ["housing_raw", "tax_raw", "tax_lake", "company_history", "property_history", "housing_extract",
          "tax_extract"]

CASES = {
    "bronze_period_audit": (audits.BRONZE_PERIOD_AUDIT_SQL,
                            lambda s, d: audits.bronze_period_audit(read_source(s, d, "housing_raw"),
                                                                    read_source(s, d, "tax_raw"))),
    "lake_period_summary": (audits.LAKE_PERIOD_SUMMARY_SQL,
                            lambda s, d: audits.lake_period_summary(read_source(s, d, "tax_lake"))),
    "bronze_hash_integrity": (audits.BRONZE_HASH_INTEGRITY_SQL,
                              lambda s, d: audits.bronze_hash_integrity(read_source(s, d, "housing_raw"),
                                                                        read_source(s, d, "tax_raw"),
                                                                        read_source(s, d, "tax_lake"))),
    "reconcile_lake_with_bronze": (audits.RECONCILE_LAKE_WITH_BRONZE_SQL,
                                   lambda s, d: audits.reconcile_lake_with_bronze(read_source(s, d, "tax_raw"),
                                                                                  read_source(s, d, "tax_lake"))),
    "dim_company": (gold.DIM_COMPANY_SQL, lambda s, d: gold.dim_company(read_source(s, d, "company_history"))),
    "dim_accommodation": (gold.DIM_ACCOMMODATION_SQL,
                          lambda s, d: gold.dim_accommodation(read_source(s, d, "property_history"))),
    "fact_company_quarter": (gold.FACT_COMPANY_QUARTER_SQL,
                             lambda s, d: gold.Warehouse(s, d).fact_company),
    "fact_accommodation_snapshot": (gold.FACT_ACCOMMODATION_SNAPSHOT_SQL,
                                    lambda s, d: gold.Warehouse(s, d).fact_accommodation),
    "turnover_per_bed_by_type": (metrics.TURNOVER_PER_BED_BY_TYPE_SQL,
                                 lambda s, d: metrics.turnover_per_bed_by_type_job(s, d)),
    "stg_housing_accommodation": (silver.STG_HOUSING_ACCOMMODATION_SQL,
                                  lambda s, d: silver.stg_housing_accommodation(read_source(s, d, "housing_raw"))),
    "stg_tax_company_quarter": (silver.STG_TAX_COMPANY_QUARTER_SQL,
                                lambda s, d: silver.stg_tax_company_quarter(read_source(s, d, "tax_raw"))),
    "stg_company_latest": (silver.STG_COMPANY_LATEST_SQL,
                           lambda s, d: silver.stg_company_latest(
                               silver.stg_tax_company_quarter(read_source(s, d, "tax_raw")),
                               silver.stg_housing_accommodation(read_source(s, d, "housing_raw")))),
    "stg_housing_features": (silver.STG_HOUSING_FEATURES_SQL,
                             lambda s, d: silver.stg_housing_features(read_source(s, d, "housing_raw"))),
    "dim_geography": (gold.DIM_GEOGRAPHY_SQL, lambda s, d: gold.Warehouse(s, d).dim_geography),
    "dim_feature": (gold.DIM_FEATURE_SQL, lambda s, d: gold.Warehouse(s, d).dim_feature),
    "bridge_accommodation_feature": (gold.BRIDGE_ACCOMMODATION_FEATURE_SQL, lambda s, d: gold.Warehouse(s, d).bridge),
    "employees_per_100_beds": (metrics.EMPLOYEES_PER_100_BEDS_SQL, metrics.employees_per_100_beds_job),
    "turnover_per_bed_by_region": (metrics.TURNOVER_PER_BED_BY_REGION_SQL, metrics.turnover_per_bed_by_region_job),
    "company_performance": (metrics.COMPANY_PERFORMANCE_SQL, lambda s, d: metrics.company_performance_job(s, d)),
    "allocate_turnover_by_beds": (metrics.ALLOCATE_TURNOVER_BY_BEDS_SQL, metrics.allocate_turnover_by_beds_job),
    "capacity_by_region": (metrics.CAPACITY_BY_REGION_SQL, metrics.capacity_by_region_job),
    "properties_without_taxpayer": (audits.PROPERTIES_WITHOUT_TAXPAYER_SQL, audits.properties_without_taxpayer_job),
    "tax_revisions": (audits.TAX_REVISIONS_SQL, audits.tax_revisions_job),
    "current_register": (snapshots.CURRENT_REGISTER_SQL, snapshots.current_register_job),
    "fact_company_quarter_strict_asof": (gold.FACT_COMPANY_QUARTER_STRICT_ASOF_SQL,
                                         gold.fact_company_quarter_strict_asof_job),
    "fact_company_quarter_latest_load": (gold.FACT_COMPANY_QUARTER_LATEST_LOAD_SQL,
                                         gold.fact_company_quarter_latest_load_job),
    "fact_company_quarter_drop_empty": (gold.FACT_COMPANY_QUARTER_DROP_EMPTY_SQL,
                                        gold.fact_company_quarter_drop_empty_job),
    "fact_accommodation_latest_load": (gold.FACT_ACCOMMODATION_LATEST_LOAD_SQL, gold.fact_accommodation_latest_load_job),
    "turnover_per_bed_by_feature": (metrics.TURNOVER_PER_BED_BY_FEATURE_SQL, metrics.turnover_per_bed_by_feature_job),
    "turnover_per_bed_by_type_latest_load": (metrics.TURNOVER_PER_BED_BY_TYPE_LATEST_LOAD_SQL,
                                             metrics.turnover_per_bed_by_type_latest_load_job),
    "accommodation_as_of": (snapshots.ACCOMMODATION_AS_OF_SQL,
                            lambda s, d: snapshots.accommodation_as_of(read_source(s, d, "property_history"),
                                                                       dt.datetime(2025, 1, 1))),
    "publish_masked_company": (publish.PUBLISH_MASKED_COMPANY_SQL,
                               lambda s, d: publish.mask_company(gold.dim_company(read_source(s, d, "company_history")))),
    "masking_leak_check": (publish.MASKING_LEAK_CHECK_SQL, publish.masking_leak_check_job),
    "contact_preview": (publish.CONTACT_PREVIEW_SQL, publish.contact_preview_job),
    "gold_dq_report": (quality.GOLD_DQ_REPORT_SQL, quality.gold_dq_report_job),
    "dq_failing_rows": (quality.DQ_FAILING_ROWS_SQL, quality.dq_failing_rows_job),
    "gold_catalog": (catalog.GOLD_CATALOG_SQL, catalog.gold_catalog_job),
    "flag_misread_lines": (misread.FLAG_MISREAD_LINES_SQL, misread.flag_misread_lines_job),
    "bronze_load_gate": (loads.BRONZE_LOAD_GATE_SQL, loads.bronze_load_gate_job),
    "mirror_tax_to_lake": (lake.MIRROR_TAX_TO_LAKE_SQL, lake.mirror_tax_to_lake_job),
    "company_snapshot": (snapshots.COMPANY_SNAPSHOT_SQL, lambda s, d: snapshots.company_snapshot_job(s, d)),
    "accommodation_snapshot": (snapshots.ACCOMMODATION_SNAPSHOT_SQL,
                               lambda s, d: snapshots.accommodation_snapshot_job(s, d)),
    "publish_full_views": (publish.PUBLISH_FULL_VIEWS_SQL, publish.publish_full_views_job),
    "publish_for_audience": (publish.PUBLISH_FOR_AUDIENCE_SQL, publish.publish_for_audience_job),
    "load_housing_month": (loads.LOAD_HOUSING_MONTH_SQL, loads.load_housing_month_job),
    "load_tax_quarter": (loads.LOAD_TAX_QUARTER_SQL, loads.load_tax_quarter_job),
    "backfill_housing_history": (loads.BACKFILL_HOUSING_HISTORY_SQL, loads.backfill_housing_history_job),
    "backfill_tax_history": (loads.BACKFILL_TAX_HISTORY_SQL, loads.backfill_tax_history_job),
    "replay_accommodation_history": (snapshots.REPLAY_ACCOMMODATION_HISTORY_SQL,
                                     snapshots.replay_accommodation_history_job),
    "replay_company_history": (snapshots.REPLAY_COMPANY_HISTORY_SQL, snapshots.replay_company_history_job),
    "dropped_duplicates_report": (loads.DROPPED_DUPLICATES_REPORT_SQL, loads.dropped_duplicates_report_job),
    "publish_lake_table": (lake.PUBLISH_LAKE_TABLE_SQL, lake.publish_lake_table_job),
    "compact_bronze_latest": (audits.COMPACT_BRONZE_LATEST_SQL, audits.compact_bronze_latest_job),
    "company_change_log": (snapshots.COMPANY_CHANGE_LOG_SQL,
                           lambda s, d: snapshots.company_change_log(read_source(s, d, "company_history"))),
    "company_as_of": (snapshots.COMPANY_AS_OF_SQL,
                      lambda s, d: snapshots.company_as_of(read_source(s, d, "company_history"),
                                                           dt.datetime(2025, 1, 1))),
}


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_dir, name, folder):
    src = os.path.join(data_dir, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{src}/{t}.parquet')")
    sql, build = CASES[name]
    expected = _rows(con.execute(sql).fetchall())
    got = _rows(build(spark, src).collect())
    assert got == expected
