"""Business queries over the gold star schema.

The analyses relate accommodation capacity to company tax figures: each
capacity-fact row is joined to its company's quarter (drill-across on
``company_sk`` and ``quarter_sk``), so, as published, a company's turnover
counts once per joined capacity row.  The allocated variants instead spread
the company figures over its capacity rows in proportion to beds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.functions.columns import ratio
from innledger.operators.relate import allocate_by_weight
from innledger.plans.gold import (BRIDGE_ACCOMMODATION_FEATURE_SQL, DIM_ACCOMMODATION_SQL, DIM_COMPANY_SQL,
                                  DIM_FEATURE_SQL, DIM_GEOGRAPHY_SQL, FACT_ACCOMMODATION_LATEST_LOAD_SQL,
                                  FACT_ACCOMMODATION_SNAPSHOT_SQL, FACT_COMPANY_QUARTER_SQL, Warehouse)


def drill_across(capacity: DataFrame, company: DataFrame) -> DataFrame:
    """Capacity rows joined to their company quarter (NULL keys join nothing)."""
    c = company.select("company_sk", "quarter_sk", F.col("turnover_eur").alias("c_turnover_eur"),
                       F.col("employees_cnt").alias("c_employees_cnt"))
    return capacity.join(c, ["company_sk", "quarter_sk"], "inner")


def _current(dim: DataFrame, *cols: str) -> DataFrame:
    return dim.where("is_current").select(*cols)


def _desc_nulls_last(c: str):
    return F.col(c).desc_nulls_last()


def turnover_per_bed_by_type(capacity: DataFrame, company: DataFrame, dim_acc: DataFrame) -> DataFrame:
    j = drill_across(capacity, company).join(_current(dim_acc, "accommodation_sk", "type"), "accommodation_sk")
    out = j.groupBy("type", "quarter_sk").agg(
        F.sum("c_turnover_eur").alias("_turnover"), F.sum("beds_total").alias("beds_total"))
    return out.select("type", "quarter_sk", ratio(F.col("_turnover"), F.col("beds_total")).alias("turnover_per_bed"),
                      "beds_total").orderBy(F.col("quarter_sk").asc_nulls_last(), _desc_nulls_last("turnover_per_bed"))


def employees_per_100_beds(capacity: DataFrame, company: DataFrame, dim_acc: DataFrame) -> DataFrame:
    j = drill_across(capacity, company).join(_current(dim_acc, "accommodation_sk", "type"), "accommodation_sk")
    out = j.groupBy("type", "quarter_sk").agg(
        F.sum("c_employees_cnt").alias("_staff"), F.sum("beds_total").alias("beds_total"))
    return out.select("type", "quarter_sk",
                      ratio(F.col("_staff"), F.col("beds_total"), 100.0).alias("employees_per_100_beds"),
                      "beds_total").orderBy(F.col("quarter_sk").asc_nulls_last(),
                                            _desc_nulls_last("employees_per_100_beds"))


def turnover_per_bed_by_feature(capacity: DataFrame, company: DataFrame, properties: DataFrame, listed: DataFrame,
                                dim_feat: DataFrame) -> DataFrame:
    """A property counts under each of its features.

    ``properties`` and ``listed`` are the bridge as :func:`~innledger.plans.gold.shared_features`
    gives it: properties that share their features are summed first, so an
    owner's properties never meet its features one by one.
    """
    sums = lambda df, turnover, *keys: df.groupBy(*keys, "quarter_sk").agg(F.sum(turnover).alias("_turnover"), F.sum("beds_total").alias("beds_total"))
    held = sums(drill_across(capacity, company).join(properties, "accommodation_sk"), "c_turnover_eur", "holder")
    feats = listed.join(dim_feat.select("feature_sk", F.col("name").alias("feature")), "feature_sk")
    out = sums(held.join(feats, "holder"), "_turnover", "feature")
    return out.select("feature", "quarter_sk", ratio(F.col("_turnover"), F.col("beds_total")).alias("turnover_per_bed"),
                      "beds_total").orderBy(F.col("quarter_sk").asc_nulls_last(), _desc_nulls_last("turnover_per_bed"))


def turnover_per_bed_by_region(capacity: DataFrame, company: DataFrame, dim_geo: DataFrame) -> DataFrame:
    j = drill_across(capacity, company).join(dim_geo, "geo_sk")
    out = j.groupBy("region", "island", "quarter_sk").agg(
        F.sum("c_turnover_eur").alias("_turnover"), F.sum("beds_total").alias("beds_total"))
    return out.select("region", "island", "quarter_sk",
                      ratio(F.col("_turnover"), F.col("beds_total")).alias("turnover_per_bed"),
                      "beds_total").orderBy("region", "island", "quarter_sk")


def company_performance(capacity: DataFrame, company: DataFrame, dim_comp: DataFrame,
                        company_ids: Sequence[str] | None = None) -> DataFrame:
    """Quarterly series for chosen companies (all companies by default)."""
    d = _current(dim_comp, "company_sk", "company_id")
    if company_ids is not None:
        d = d.where(F.col("company_id").isin(list(company_ids)))
    j = drill_across(capacity, company).join(d, "company_sk")
    out = j.groupBy("company_id", "quarter_sk").agg(
        F.sum("c_turnover_eur").alias("turnover_eur"), F.sum("beds_total").alias("beds_total"))
    return out.select("company_id", "quarter_sk", F.col("turnover_eur").cast("decimal(28,2)").alias("turnover_eur"),
                      "beds_total", ratio(F.col("turnover_eur"), F.col("beds_total")).alias("turnover_per_bed")
                      ).orderBy("quarter_sk", "company_id")


def allocate_turnover_by_beds(capacity: DataFrame, company: DataFrame) -> DataFrame:
    """Company turnover and staff spread over its capacity rows by beds.

    For every company quarter with beds the shares add up to the company's
    figures; a company quarter without beds gets NULL shares.
    """
    j = drill_across(capacity, company)
    out = allocate_by_weight(j, ["company_sk", "quarter_sk"], "beds_total",
                             {"turnover_share": "c_turnover_eur", "employees_share": "c_employees_cnt"})
    return out.select("accommodation_sk", "company_sk", "quarter_sk", "geo_sk", "beds_total",
                      "turnover_share", "employees_share")


def turnover_per_bed_by_type_allocated(allocated: DataFrame, dim_acc: DataFrame) -> DataFrame:
    j = allocated.join(_current(dim_acc, "accommodation_sk", "type"), "accommodation_sk")
    out = j.groupBy("type", "quarter_sk").agg(
        F.sum("turnover_share").alias("_turnover"), F.sum("beds_total").alias("beds_total"))
    return out.select("type", "quarter_sk", ratio(F.col("_turnover"), F.col("beds_total")).alias("turnover_per_bed"),
                      "beds_total").orderBy(F.col("quarter_sk").asc_nulls_last(), _desc_nulls_last("turnover_per_bed"))


def employees_per_100_beds_allocated(allocated: DataFrame, dim_acc: DataFrame) -> DataFrame:
    """Staff per 100 beds by current property type and quarter, with company staff spread by beds.

    A company's staff count once in total rather than once per property;
    NULL when a group has no beds or no share.
    """
    j = allocated.join(_current(dim_acc, "accommodation_sk", "type"), "accommodation_sk")
    out = j.groupBy("type", "quarter_sk").agg(
        F.sum("employees_share").alias("_staff"), F.sum("beds_total").alias("beds_total"))
    return out.select("type", "quarter_sk", ratio(F.col("_staff"), F.col("beds_total"), 100.0)
                      .alias("employees_per_100_beds"), "beds_total").orderBy(
        F.col("quarter_sk").asc_nulls_last(), _desc_nulls_last("employees_per_100_beds"))


def capacity_by_region(capacity: DataFrame, dim_geo: DataFrame) -> DataFrame:
    """Supply per region, island and quarter, with the number of distinct properties."""
    j = capacity.join(dim_geo, "geo_sk")
    return j.groupBy("region", "island", "quarter_sk").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rooms_cnt", "beds_total", "caravan_spots", "tent_spots")],
        F.count_distinct("accommodation_sk").alias("properties"),
    )


# ---- jobs over a folder of source tables ----

def turnover_per_bed_by_type_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return turnover_per_bed_by_type(w.fact_accommodation, w.fact_company, w.dim_accommodation)


def turnover_per_bed_by_type_latest_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return turnover_per_bed_by_type(w.fact_accommodation_latest, w.fact_company, w.dim_accommodation)


def employees_per_100_beds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return employees_per_100_beds(w.fact_accommodation, w.fact_company, w.dim_accommodation)


def turnover_per_bed_by_feature_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return turnover_per_bed_by_feature(w.fact_accommodation, w.fact_company, *w.shared_features, w.dim_feature)


def turnover_per_bed_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return turnover_per_bed_by_region(w.fact_accommodation, w.fact_company, w.dim_geography)


def company_performance_job(spark: SparkSession, source_dir: str, company_ids: Sequence[str] | None = None
                            ) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return company_performance(w.fact_accommodation, w.fact_company, w.dim_company, company_ids)


def allocate_turnover_by_beds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return allocate_turnover_by_beds(w.fact_accommodation, w.fact_company)


def turnover_per_bed_by_type_allocated_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return turnover_per_bed_by_type_allocated(allocate_turnover_by_beds(w.fact_accommodation, w.fact_company),
                                              w.dim_accommodation)


def employees_per_100_beds_allocated_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return employees_per_100_beds_allocated(allocate_turnover_by_beds(w.fact_accommodation, w.fact_company),
                                            w.dim_accommodation)


def capacity_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return capacity_by_region(w.fact_accommodation, w.dim_geography)


TURNOVER_PER_BED_BY_TYPE_SQL = (
    "WITH f AS (" + FACT_ACCOMMODATION_SNAPSHOT_SQL + "), c AS (" + FACT_COMPANY_QUARTER_SQL
    + "), d AS (" + DIM_ACCOMMODATION_SQL + """)
SELECT d."type", f.quarter_sk, CAST(sum(c.turnover_eur) AS DOUBLE) / nullif(sum(f.beds_total), 0) AS turnover_per_bed,
       sum(f.beds_total)::BIGINT AS beds_total
FROM f JOIN c ON f.company_sk = c.company_sk AND f.quarter_sk = c.quarter_sk
       JOIN d ON f.accommodation_sk = d.accommodation_sk AND d.is_current
GROUP BY d."type", f.quarter_sk
""")

_FACTS_SQL = "WITH f AS (" + FACT_ACCOMMODATION_SNAPSHOT_SQL + "), c AS (" + FACT_COMPANY_QUARTER_SQL + ")"
_JOINED_SQL = "fc AS (SELECT f.*, c.turnover_eur AS c_turnover, c.employees_cnt AS c_staff FROM f JOIN c " \
              "ON f.company_sk = c.company_sk AND f.quarter_sk = c.quarter_sk)"

EMPLOYEES_PER_100_BEDS_SQL = _FACTS_SQL + ", d AS (" + DIM_ACCOMMODATION_SQL + "), " + _JOINED_SQL + """
SELECT d."type", fc.quarter_sk, 100 * CAST(sum(fc.c_staff) AS DOUBLE) / nullif(sum(fc.beds_total), 0)
         AS employees_per_100_beds, sum(fc.beds_total)::BIGINT AS beds_total
FROM fc JOIN d ON fc.accommodation_sk = d.accommodation_sk AND d.is_current
GROUP BY d."type", fc.quarter_sk
"""

TURNOVER_PER_BED_BY_REGION_SQL = _FACTS_SQL + ", g AS (" + DIM_GEOGRAPHY_SQL + "), " + _JOINED_SQL + """
SELECT g.region, g.island, fc.quarter_sk, CAST(sum(fc.c_turnover) AS DOUBLE) / nullif(sum(fc.beds_total), 0)
         AS turnover_per_bed, sum(fc.beds_total)::BIGINT AS beds_total
FROM fc JOIN g ON fc.geo_sk = g.geo_sk
GROUP BY g.region, g.island, fc.quarter_sk
"""

COMPANY_PERFORMANCE_SQL = _FACTS_SQL + ", dc AS (" + DIM_COMPANY_SQL + "), " + _JOINED_SQL + """
SELECT dc.company_id, fc.quarter_sk, sum(fc.c_turnover)::DECIMAL(28,2) AS turnover_eur,
       sum(fc.beds_total)::BIGINT AS beds_total,
       CAST(sum(fc.c_turnover) AS DOUBLE) / nullif(sum(fc.beds_total), 0) AS turnover_per_bed
FROM fc JOIN dc ON fc.company_sk = dc.company_sk AND dc.is_current
GROUP BY dc.company_id, fc.quarter_sk
"""

ALLOCATE_TURNOVER_BY_BEDS_SQL = _FACTS_SQL + ", " + _JOINED_SQL + """
SELECT accommodation_sk, company_sk, quarter_sk, geo_sk, beds_total,
       CASE WHEN b <> 0 THEN CAST(c_turnover AS DOUBLE) * CAST(beds_total AS DOUBLE) / CAST(b AS DOUBLE) END
         AS turnover_share,
       CASE WHEN b <> 0 THEN CAST(c_staff AS DOUBLE) * CAST(beds_total AS DOUBLE) / CAST(b AS DOUBLE) END
         AS employees_share
FROM (SELECT *, sum(beds_total) OVER (PARTITION BY company_sk, quarter_sk) AS b FROM fc)
"""

CAPACITY_BY_REGION_SQL = "WITH f AS (" + FACT_ACCOMMODATION_SNAPSHOT_SQL + "), g AS (" + DIM_GEOGRAPHY_SQL + """)
SELECT g.region, g.island, f.quarter_sk, sum(rooms_cnt)::BIGINT AS rooms_cnt, sum(beds_total)::BIGINT AS beds_total,
       sum(caravan_spots)::BIGINT AS caravan_spots, sum(tent_spots)::BIGINT AS tent_spots,
       count(DISTINCT accommodation_sk)::BIGINT AS properties
FROM f JOIN g ON f.geo_sk = g.geo_sk
GROUP BY g.region, g.island, f.quarter_sk
"""

TURNOVER_PER_BED_BY_FEATURE_SQL = (_FACTS_SQL + ", b AS (" + BRIDGE_ACCOMMODATION_FEATURE_SQL + "), df AS ("
                                   + DIM_FEATURE_SQL + "), " + _JOINED_SQL + """
SELECT df.name AS feature, fc.quarter_sk,
       CAST(sum(fc.c_turnover) AS DOUBLE) / nullif(sum(fc.beds_total), 0) AS turnover_per_bed,
       sum(fc.beds_total)::BIGINT AS beds_total
FROM fc JOIN b ON fc.accommodation_sk = b.accommodation_sk JOIN df ON b.feature_sk = df.feature_sk
GROUP BY df.name, fc.quarter_sk
""")

TURNOVER_PER_BED_BY_TYPE_LATEST_LOAD_SQL = (
    "WITH f AS (" + FACT_ACCOMMODATION_LATEST_LOAD_SQL + "), c AS (" + FACT_COMPANY_QUARTER_SQL
    + "), d AS (" + DIM_ACCOMMODATION_SQL + """)
SELECT d."type", f.quarter_sk, CAST(sum(c.turnover_eur) AS DOUBLE) / nullif(sum(f.beds_total), 0) AS turnover_per_bed,
       sum(f.beds_total)::BIGINT AS beds_total
FROM f JOIN c ON f.company_sk = c.company_sk AND f.quarter_sk = c.quarter_sk
       JOIN d ON f.accommodation_sk = d.accommodation_sk AND d.is_current
GROUP BY d."type", f.quarter_sk
""")
