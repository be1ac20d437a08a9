"""How much of the registered capacity the turnover-per-bed results rest on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innledger.functions import columns as C
from innledger.operators.clean import newest_per_key
from innledger.plans import silver
from innledger.plans.gold import DIM_ACCOMMODATION_SQL, DIM_COMPANY_SQL, FACT_COMPANY_QUARTER_SQL, Warehouse, lookup_key


def capacity_coverage(housing: DataFrame, dim_comp: DataFrame, dim_acc: DataFrame, company: DataFrame, calendar: DataFrame) -> DataFrame:
    """``quarter_sk, outcome, properties, beds_total, beds_share``: where the beds of each quarter end up.

    Every registered property counts once a quarter, with its newest load.  It
    is 'counted' when its company's turnover reaches the results; any other
    outcome names the first step that loses it.  The share is NULL in a quarter
    without beds.
    """
    rows = housing.select(
        F.lower(C.business_key(F.coalesce("property_bk", F.lit("")), "name")).alias("bk"),
        F.col("reporting_quarter_sk").alias("quarter_sk"),
        F.col("property_bk").isNotNull().alias("owned"),
        C.digits_only("registry_code").alias("company_id"),
        "period_date", "ingested_at", "beds_total",
    )
    newest = newest_per_key(rows, ["bk", "quarter_sk"], ["period_date", "ingested_at", "beds_total"])
    current = dim_acc.where("is_current").select(F.col("accommodation_sk").alias("current_sk")).distinct()
    # summed by company before the company joins, so an owner of many properties is one row a quarter there
    by_company = (newest.join(current, C.surrogate_key("bk") == F.col("current_sk"), "left")
                  .groupBy("owned", "company_id", "quarter_sk", F.col("current_sk").isNotNull().alias("listed"))
                  .agg(F.count("*").alias("properties"), F.sum("beds_total").alias("beds_total")))
    keyed = lookup_key(by_company, "company_id", dim_comp, "company_id", "company_sk", calendar)
    found = keyed.join(company.select("company_sk", "quarter_sk", "turnover_eur"), ["company_sk", "quarter_sk"], "left")
    outcome = (F.when(~F.col("owned"), "no owner code")
               .when(F.col("company_sk").isNull(), "unknown owner")
               .when(~F.col("listed"), "unknown property")
               .when(F.col("turnover_eur").isNull(), "no tax figures")
               .when(F.col("turnover_eur") == 0, "no turnover")
               .otherwise("counted"))
    out = found.groupBy("quarter_sk", outcome.alias("outcome")).agg(
        F.sum("properties").alias("properties"), F.sum("beds_total").cast("bigint").alias("beds_total"))
    quarter_beds = F.sum("beds_total").over(Window.partitionBy("quarter_sk"))  # a handful of outcomes each
    return out.withColumn("beds_share", C.ratio(F.col("beds_total"), quarter_beds))


def capacity_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return capacity_coverage(w.stg_housing, w.dim_company, w.dim_accommodation, w.fact_company, w.calendar)


# ---- reference SQL (DuckDB, source tables registered as views by name) ----

CAPACITY_COVERAGE_SQL = f"""
WITH h AS ({silver.STG_HOUSING_ACCOMMODATION_SQL}), dc AS ({DIM_COMPANY_SQL}), da AS ({DIM_ACCOMMODATION_SQL}), c AS ({FACT_COMPANY_QUARTER_SQL}),
newest AS (
  SELECT lower(coalesce(property_bk, '') || '|' || coalesce(name, '')) AS bk, reporting_quarter_sk AS quarter_sk, property_bk,
         regexp_replace(registry_code, '[^0-9]', '', 'g') AS company_id, beds_total
  FROM h QUALIFY row_number() OVER (PARTITION BY bk, quarter_sk ORDER BY period_date DESC, ingested_at DESC, beds_total DESC) = 1
),
judged AS (
  SELECT n.quarter_sk, n.beds_total,
         CASE WHEN n.property_bk IS NULL THEN 'no owner code'
              WHEN k.company_sk IS NULL OR n.quarter_sk NOT BETWEEN 20001 AND 20354 THEN 'unknown owner'
              WHEN n.bk NOT IN (SELECT accommodation_bk FROM da WHERE is_current) THEN 'unknown property'
              WHEN c.quarter_sk IS NULL THEN 'no tax figures'
              WHEN c.turnover_eur = 0 THEN 'no turnover' ELSE 'counted' END AS outcome
  FROM newest n LEFT JOIN (SELECT DISTINCT company_id, company_sk FROM dc) k USING (company_id)
       LEFT JOIN c ON c.company_sk = k.company_sk AND c.quarter_sk = n.quarter_sk
)
SELECT quarter_sk, outcome, count(*) AS properties, sum(beds_total)::BIGINT AS beds_total,
       sum(beds_total)::DOUBLE / nullif(sum(sum(beds_total)) OVER (PARTITION BY quarter_sk), 0)::DOUBLE AS beds_share
FROM judged GROUP BY quarter_sk, outcome
"""
