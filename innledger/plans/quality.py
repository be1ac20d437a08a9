"""The warehouse's data tests on gold, as counts and as failing rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger import storage
from innledger.operators.quality import any_negative, null_keys, report
from innledger.plans.gold import (CAPACITIES, DIM_ACCOMMODATION_SQL, DIM_COMPANY_SQL, DIM_GEOGRAPHY_SQL,
                                  FACT_ACCOMMODATION_SNAPSHOT_SQL, Warehouse)

QUARTER_CHECK = "relationships_fact_accommodation_snapshot_quarter_sk"
GEO_CHECK = "relationships_fact_accommodation_snapshot_geo_sk"
NEGATIVE_CHECK = "no_negative_capacity"


def flag_fact_rows(fact: DataFrame, calendar: DataFrame, dim_geo: DataFrame) -> DataFrame:
    """Capacity-fact rows with the names of the tests they fail (one pass)."""
    # the calendar is bounded by its parameters, so it is broadcast
    cal = F.broadcast(calendar.select("quarter_sk", F.lit(True).alias("_cal")).distinct())
    geo = dim_geo.select("geo_sk", F.lit(True).alias("_geo")).distinct()
    j = fact.join(cal, "quarter_sk", "left").join(geo, "geo_sk", "left")
    checks = F.array_compact(F.array(
        F.when(F.col("quarter_sk").isNotNull() & F.col("_cal").isNull(), F.lit(QUARTER_CHECK)),
        F.when(F.col("geo_sk").isNotNull() & F.col("_geo").isNull(), F.lit(GEO_CHECK)),
        F.when(any_negative(CAPACITIES), F.lit(NEGATIVE_CHECK)),
    ))
    return j.withColumn("failed_checks", checks)


def dq_failing_rows(fact: DataFrame, calendar: DataFrame, dim_geo: DataFrame) -> DataFrame:
    """One row per failing (test, fact row)."""
    flagged = flag_fact_rows(fact, calendar, dim_geo)
    return flagged.select(F.explode("failed_checks").alias("check_name"), "accommodation_sk", "company_sk",
                          "quarter_sk", "geo_sk", "beds_total")


def gold_dq_report(w: Warehouse) -> DataFrame:
    """Failure count, severity and status of each of the eight gold tests."""
    flagged = flag_fact_rows(w.fact_accommodation, w.calendar, w.dim_geography)
    fact_counts = flagged.agg(*[F.count_if(F.array_contains("failed_checks", c)).alias(c)
                                for c in (QUARTER_CHECK, GEO_CHECK, NEGATIVE_CHECK)])
    repeated = w.calendar.where(F.col("quarter_sk").isNotNull()).groupBy("quarter_sk").count().where("count > 1")
    parts = [
        w.dim_company.agg(null_keys(w.dim_company, "company_sk").alias("failures"))
        .select(F.lit("not_null_dim_company_company_sk").alias("check_name"), "failures"),
        w.dim_accommodation.agg(null_keys(w.dim_accommodation, "accommodation_sk").alias("failures"))
        .select(F.lit("not_null_dim_accommodation_accommodation_sk").alias("check_name"), "failures"),
        w.dim_geography.agg(null_keys(w.dim_geography, "geo_sk").alias("failures"))
        .select(F.lit("not_null_dim_geography_geo_sk").alias("check_name"), "failures"),
        w.calendar.agg(null_keys(w.calendar, "quarter_sk").alias("failures"))
        .select(F.lit("not_null_dim_calendar_quarter_quarter_sk").alias("check_name"), "failures"),
        repeated.agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit("unique_dim_calendar_quarter_quarter_sk").alias("check_name"), "failures"),
        fact_counts.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("failures"))
            for c in (QUARTER_CHECK, GEO_CHECK, NEGATIVE_CHECK)]))),
    ]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return report(counts, "warn")


def gold_dq_report_job(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None,
                       root: str | None = None) -> DataFrame:
    """Run the tests, append the report with its run time to the report table, return it."""
    w = Warehouse(spark, source_dir, root, materialize=("stg_housing_accommodation",))
    rows = gold_dq_report(w).collect()
    when = run_time or dt.datetime.now().replace(microsecond=0)
    stored = spark.createDataFrame(rows, "check_name string, failures bigint, severity string, status string")
    stored.withColumn("run_time", F.lit(when).cast("timestamp_ntz")).write.mode("append").parquet(
        storage.table_path(spark, "quality/gold_dq_report", root))
    return stored


def dq_failing_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir, materialize=("stg_housing_accommodation",))
    return dq_failing_rows(w.fact_accommodation, w.calendar, w.dim_geography)


# ---- reference SQL (DuckDB, source tables registered as views by name) ----

_FLAGGED_SQL = f"""
WITH f AS ({FACT_ACCOMMODATION_SNAPSHOT_SQL}), g AS ({DIM_GEOGRAPHY_SQL}),
cal AS (SELECT (y * 10 + q)::INTEGER AS quarter_sk FROM range(2000, 2036) a(y), range(1, 5) b(q)),
flagged AS (
  SELECT f.*,
         f.quarter_sk IS NOT NULL AND f.quarter_sk NOT IN (SELECT quarter_sk FROM cal) AS bad_quarter,
         f.geo_sk IS NOT NULL AND f.geo_sk NOT IN (SELECT geo_sk FROM g) AS bad_geo,
         least(rooms_cnt, beds_total, caravan_spots, tent_spots) < 0 AS negative
  FROM f
)"""

DQ_FAILING_ROWS_SQL = _FLAGGED_SQL + f"""
SELECT '{QUARTER_CHECK}' AS check_name, accommodation_sk, company_sk, quarter_sk, geo_sk, beds_total
FROM flagged WHERE bad_quarter
UNION ALL SELECT '{GEO_CHECK}', accommodation_sk, company_sk, quarter_sk, geo_sk, beds_total FROM flagged WHERE bad_geo
UNION ALL SELECT '{NEGATIVE_CHECK}', accommodation_sk, company_sk, quarter_sk, geo_sk, beds_total
FROM flagged WHERE negative
"""

GOLD_DQ_REPORT_SQL = _FLAGGED_SQL + f""",
dc AS ({DIM_COMPANY_SQL}), da AS ({DIM_ACCOMMODATION_SQL}), g2 AS ({DIM_GEOGRAPHY_SQL}),
counts AS (
  SELECT 'not_null_dim_company_company_sk' AS check_name, count(*) FILTER (WHERE company_sk IS NULL) AS failures
  FROM dc
  UNION ALL SELECT 'not_null_dim_accommodation_accommodation_sk', count(*) FILTER (WHERE accommodation_sk IS NULL)
  FROM da
  UNION ALL SELECT 'not_null_dim_geography_geo_sk', count(*) FILTER (WHERE geo_sk IS NULL) FROM g2
  UNION ALL SELECT 'not_null_dim_calendar_quarter_quarter_sk', count(*) FILTER (WHERE quarter_sk IS NULL) FROM cal
  UNION ALL SELECT 'unique_dim_calendar_quarter_quarter_sk', count(*) FROM (
    SELECT quarter_sk FROM cal WHERE quarter_sk IS NOT NULL GROUP BY quarter_sk HAVING count(*) > 1)
  UNION ALL SELECT '{QUARTER_CHECK}', count(*) FILTER (WHERE bad_quarter) FROM flagged
  UNION ALL SELECT '{GEO_CHECK}', count(*) FILTER (WHERE bad_geo) FROM flagged
  UNION ALL SELECT '{NEGATIVE_CHECK}', count(*) FILTER (WHERE negative) FROM flagged
)
SELECT check_name, failures::BIGINT AS failures, 'warn' AS severity,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'warn' END AS status
FROM counts
"""
