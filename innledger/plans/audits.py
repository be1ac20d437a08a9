"""Audits and monitors over bronze and the lake copy.

All are single aggregates over the stored tables (no driver-side loops):
period audits, hash integrity, lake-versus-bronze reconciliation, header
drift, tax revisions, owners without a taxpayer, compaction and cheap
approximate distinct counts for very large periods.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger import storage
from innledger.functions import columns as C
from innledger.functions.payload import parse_payload
from innledger.plans import headers as H
from innledger.plans import silver
from innledger.sources.bronze import HOUSING_BRONZE, BronzeTable
from innledger.sources.tables import read_source


def _feed(df: DataFrame, feed: str, period: str) -> DataFrame:
    return df.select(F.lit(feed).alias("feed"), F.col(period).alias("period"), "record_hash", "raw_json",
                     "ingested_at")


def bronze_period_audit(housing_raw: DataFrame, tax_raw: DataFrame, lateness_days: int = 30) -> DataFrame:
    """Per feed and period: rows, distinct hashes, surplus rows, load-time range, late rows."""
    rows = _feed(housing_raw, "housing", "period_date").unionByName(_feed(tax_raw, "tax", "period_quarter"))
    late = F.col("ingested_at") >= F.date_add(F.col("period"), lateness_days).cast("timestamp_ntz")
    out = rows.groupBy("feed", "period").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("record_hash").alias("distinct_hashes"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count_if(late).alias("late_rows"),
    )
    return out.select("feed", "period", "row_count", "distinct_hashes",
                      (F.col("row_count") - F.col("distinct_hashes")).alias("surplus_rows"),
                      "first_ingested_at", "last_ingested_at", F.col("late_rows").cast("bigint"))


def bronze_hash_integrity(housing_raw: DataFrame, tax_raw: DataFrame, tax_lake: DataFrame) -> DataFrame:
    """Per feed and period: rows whose hash is missing or not the SHA-256 of the payload."""
    rows = (_feed(housing_raw, "housing", "period_date")
            .unionByName(_feed(tax_raw, "tax", "period_quarter"))
            .unionByName(_feed(tax_lake, "lake", "period_quarter")))
    bad = F.col("record_hash").isNull() | F.col("raw_json").isNull() | (
        F.sha2(F.col("raw_json"), 256) != F.col("record_hash"))
    return rows.groupBy("feed", "period").agg(F.count(F.lit(1)).alias("row_count"),
                                              F.count_if(bad).cast("bigint").alias("mismatches"))


def reconcile_lake_with_bronze(tax_raw: DataFrame, tax_lake: DataFrame) -> DataFrame:
    """Per period: distinct hashes on each side, and those the other side holds in no period."""
    b = tax_raw.select("period_quarter", "record_hash").where(F.col("record_hash").isNotNull()).distinct()
    lk = (tax_lake.select("period_quarter", "record_hash")
          .where(F.col("record_hash").isNotNull() & F.col("period_quarter").isNotNull()).distinct())
    b_all = b.select("record_hash").distinct().withColumn("_in_bronze", F.lit(True))
    l_all = lk.select("record_hash").distinct().withColumn("_in_lake", F.lit(True))
    b_side = b.join(l_all, "record_hash", "left").groupBy("period_quarter").agg(
        F.count(F.lit(1)).alias("bronze_hashes"), F.count_if(F.col("_in_lake").isNull()).alias("missing_in_lake"))
    l_side = lk.join(b_all, "record_hash", "left").groupBy("period_quarter").agg(
        F.count(F.lit(1)).alias("lake_hashes"), F.count_if(F.col("_in_bronze").isNull()).alias("extra_in_lake"))
    out = b_side.join(l_side, "period_quarter", "full")
    return out.select("period_quarter",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                        ("bronze_hashes", "lake_hashes", "missing_in_lake", "extra_in_lake")])


def lake_period_summary(tax_lake: DataFrame) -> DataFrame:
    """Per lake period and file kind: rows, distinct hashes and load-time range."""
    return tax_lake.groupBy("period_quarter", "which").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("record_hash").alias("distinct_hashes"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def _folded_header_udf():
    """Vectorised UDF: header text NFKC-normalised, no-break spaces made
    spaces, trimmed and case-folded.  Built in a closure so executors need
    nothing but the standard library to run it."""
    import unicodedata

    def fold(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: None if k is None else
                        unicodedata.normalize("NFKC", k).replace("\u00a0", " ").strip().casefold())

    return F.pandas_udf(fold, "string")


def header_variant_usage(housing_raw: DataFrame) -> DataFrame:
    """Per register period: rows carrying the registry code under each key spelling.

    Keys are compared after NFKC normalisation, trimming and case folding.
    A row with none of the spellings counts under a NULL key name.

    One pass over the payloads: a row keeps only the keys whose first letter
    a spelling may have, and rows alike in these are counted together, so only
    a few thousand small rows remain; their distinct keys are then folded
    (Spark has no NFKC function, so a vectorised UDF does it) and matched.
    """
    spellings = sorted({a.casefold() for a in H.REGISTRY_HEADER_ALIASES})
    # printable ASCII stays as it is when normalised; any other first character may turn into a letter or be trimmed
    firsts = "".join(sorted({unicodedata.normalize("NFD", a)[0] for a in spellings}))
    likely = f"(?i)^(?:[^!-~]|[{firsts}])"
    parsed = housing_raw.select("period_date", F.explode(F.array(parse_payload("raw_json"))).alias("_m"))
    found = F.transform(F.filter(F.map_entries("_m"), lambda e: e.key.rlike(likely)), lambda e: F.struct(
        e.key.alias("key"), (e.value.isNotNull() & (e.value != F.lit('"NaN"'))).alias("filled")))
    alike = parsed.select("period_date", found.alias("_keys")).groupBy("period_date", "_keys").agg(F.count("*").alias("rows"))
    counts = alike.select("period_date", "_keys", "rows", F.explode_outer("_keys").alias("_k")).select("period_date", "_keys", "rows", "_k.*")
    keys = counts.select("key").distinct()
    matched = keys.select("key", _folded_header_udf()("key").isin(spellings).alias("_hit"))
    flagged = counts.join(matched, "key", "left").withColumn("_hit", F.coalesce(F.col("_hit"), F.lit(False)))
    per_key = flagged.where("_hit").groupBy("period_date", F.col("key").alias("key_name")).agg(
        F.sum("rows").alias("row_count"), F.sum(F.when(F.col("filled"), F.col("rows")).otherwise(0)).alias("non_null_rows"))
    groups = flagged.groupBy("period_date", "_keys").agg(F.max("rows").alias("rows"), F.bool_or("_hit").alias("_any"))
    unmatched = groups.where("not _any").groupBy("period_date").agg(F.sum("rows").alias("row_count")).select(
        "period_date", F.lit(None).cast("string").alias("key_name"), "row_count",
        F.lit(0).cast("bigint").alias("non_null_rows"))
    return per_key.select("period_date", "key_name", F.col("row_count").cast("bigint"),
                          F.col("non_null_rows").cast("bigint")).unionByName(
        unmatched.select("period_date", "key_name", F.col("row_count").cast("bigint"), "non_null_rows"))


def tax_revisions(tax_raw: DataFrame) -> DataFrame:
    """Company quarters whose figures differ between loads."""
    t = silver.stg_tax_company_quarter(tax_raw, keep=("period_quarter",))
    t = t.where(F.col("registry_code").isNotNull() & F.col("year").isNotNull())
    measures = F.struct("turnover_eur", "state_taxes_eur", "labour_taxes_eur", "employees_cnt")
    out = t.groupBy("registry_code", "year", "quarter").agg(
        F.count_distinct("period_quarter").alias("periods"),
        F.count_distinct(measures).alias("versions"),
        F.min("turnover_eur").alias("min_turnover_eur"),
        F.max("turnover_eur").alias("max_turnover_eur"),
    )
    return out.where("versions >= 2").select("registry_code", "year", "quarter", "periods", "versions",
                                             "min_turnover_eur", "max_turnover_eur")


def properties_without_taxpayer(housing: DataFrame, tax: DataFrame) -> DataFrame:
    """Register owner codes matching no taxpayer's digits, with property counts."""
    h = housing.where(F.col("registry_code").isNotNull())
    payers = tax.select(C.digits_only("registry_code").alias("registry_code")).where(
        F.col("registry_code").isNotNull()).distinct()
    orphans = h.join(payers, "registry_code", "left_anti")
    return orphans.groupBy("registry_code").agg(
        F.count_distinct(F.lower(C.business_key("property_bk", "name"))).alias("properties"),
        F.count(F.lit(1)).alias("row_count"),
        F.max("period_date").alias("last_period"),
    )


def distinct_estimate(c, lg_k: int):
    """Distinct-count estimate from a mergeable HLL sketch with 2^lg_k buckets.

    Relative standard error is about 1.04 / 2^(lg_k/2) (0.4% at 16, 0.8% at
    14).  Sketches are built map-side and merged, so no group is gathered in
    one task, and small groups are counted almost exactly.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_bronze_duplicate_rate(housing_raw: DataFrame, lg_k: int = 16) -> DataFrame:
    """Per period: exact rows and an estimate of distinct hashes (within 2% at lg_k 16)."""
    out = housing_raw.groupBy("period_date").agg(
        F.count(F.lit(1)).alias("row_count"), distinct_estimate("record_hash", lg_k).alias("distinct_hashes_est"))
    return out.withColumn("dup_rows_est", F.col("row_count") - F.col("distinct_hashes_est"))


def approx_distinct_properties_by_quarter(housing: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per reporting quarter: estimated distinct properties and owner companies."""
    h = housing.where(F.col("property_bk").isNotNull())
    return h.groupBy(F.col("reporting_quarter_sk").alias("quarter_sk")).agg(
        distinct_estimate(F.lower(C.business_key("property_bk", "name")), lg_k).alias("properties_est"),
        distinct_estimate(F.col("registry_code"), lg_k).alias("owners_est"),
    )


# ---- jobs over a folder of source tables ----

def bronze_period_audit_job(spark: SparkSession, source_dir: str, lateness_days: int = 30) -> DataFrame:
    return bronze_period_audit(read_source(spark, source_dir, "housing_raw"),
                               read_source(spark, source_dir, "tax_raw"), lateness_days)


def bronze_hash_integrity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_hash_integrity(read_source(spark, source_dir, "housing_raw"),
                                 read_source(spark, source_dir, "tax_raw"), read_source(spark, source_dir, "tax_lake"))


def reconcile_lake_with_bronze_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile_lake_with_bronze(read_source(spark, source_dir, "tax_raw"),
                                      read_source(spark, source_dir, "tax_lake"))


def lake_period_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake_period_summary(read_source(spark, source_dir, "tax_lake"))


def header_variant_usage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return header_variant_usage(read_source(spark, source_dir, "housing_raw"))


def tax_revisions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return tax_revisions(read_source(spark, source_dir, "tax_raw"))


def properties_without_taxpayer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return properties_without_taxpayer(silver.stg_housing_accommodation(read_source(spark, source_dir, "housing_raw")),
                                       silver.stg_tax_company_quarter(read_source(spark, source_dir, "tax_raw")))


def compact_bronze_latest_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The register's bronze table after its compaction in place."""
    table = BronzeTable(spark, storage.scratch_path(spark, "bronze/housing_raw", root), HOUSING_BRONZE, "period_date")
    table.compact(read_source(spark, source_dir, "housing_raw"))
    return table.read()


def approx_bronze_duplicate_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_bronze_duplicate_rate(read_source(spark, source_dir, "housing_raw"))


def approx_distinct_properties_by_quarter_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_properties_by_quarter(
        silver.stg_housing_accommodation(read_source(spark, source_dir, "housing_raw")))


# ---- reference SQL (DuckDB, source tables registered as views by name) ----

BRONZE_PERIOD_AUDIT_SQL = """
WITH rows AS (
  SELECT 'housing' AS feed, period_date AS period, record_hash, ingested_at FROM housing_raw
  UNION ALL
  SELECT 'tax', period_quarter, record_hash, ingested_at FROM tax_raw
)
SELECT feed, period, count(*)::BIGINT AS row_count, count(DISTINCT record_hash)::BIGINT AS distinct_hashes,
       (count(*) - count(DISTINCT record_hash))::BIGINT AS surplus_rows,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(*) FILTER (WHERE ingested_at >= CAST(period + INTERVAL 30 DAY AS TIMESTAMP))::BIGINT AS late_rows
FROM rows GROUP BY feed, period
"""

LAKE_PERIOD_SUMMARY_SQL = """
SELECT period_quarter, which, count(*)::BIGINT AS row_count, count(DISTINCT record_hash)::BIGINT AS distinct_hashes,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM tax_lake GROUP BY period_quarter, which
"""

BRONZE_HASH_INTEGRITY_SQL = """
WITH rows AS (
  SELECT 'housing' AS feed, period_date AS period, raw_json, record_hash FROM housing_raw
  UNION ALL SELECT 'tax', period_quarter, raw_json, record_hash FROM tax_raw
  UNION ALL SELECT 'lake', period_quarter, raw_json, record_hash FROM tax_lake
)
SELECT feed, period, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE record_hash IS NULL OR raw_json IS NULL OR sha256(raw_json) <> record_hash)::BIGINT
         AS mismatches
FROM rows GROUP BY feed, period
"""

RECONCILE_LAKE_WITH_BRONZE_SQL = """
WITH b AS (SELECT DISTINCT period_quarter, record_hash FROM tax_raw WHERE record_hash IS NOT NULL),
     l AS (SELECT DISTINCT period_quarter, record_hash FROM tax_lake
           WHERE record_hash IS NOT NULL AND period_quarter IS NOT NULL),
     bs AS (SELECT period_quarter, count(*) AS bronze_hashes,
                   count(*) FILTER (WHERE record_hash NOT IN (SELECT record_hash FROM l)) AS missing_in_lake
            FROM b GROUP BY period_quarter),
     ls AS (SELECT period_quarter, count(*) AS lake_hashes,
                   count(*) FILTER (WHERE record_hash NOT IN (SELECT record_hash FROM b)) AS extra_in_lake
            FROM l GROUP BY period_quarter)
SELECT coalesce(bs.period_quarter, ls.period_quarter) AS period_quarter,
       coalesce(bronze_hashes, 0)::BIGINT AS bronze_hashes, coalesce(lake_hashes, 0)::BIGINT AS lake_hashes,
       coalesce(missing_in_lake, 0)::BIGINT AS missing_in_lake, coalesce(extra_in_lake, 0)::BIGINT AS extra_in_lake
FROM bs FULL OUTER JOIN ls ON bs.period_quarter = ls.period_quarter
"""

PROPERTIES_WITHOUT_TAXPAYER_SQL = f"""
WITH h AS ({silver.STG_HOUSING_ACCOMMODATION_SQL}), t AS ({silver.STG_TAX_COMPANY_QUARTER_SQL}),
payers AS (SELECT DISTINCT nullif(regexp_replace(registry_code, '[^0-9]', '', 'g'), '') AS code FROM t)
SELECT registry_code, count(DISTINCT lower(property_bk || '|' || coalesce(name, '')))::BIGINT AS properties,
       count(*)::BIGINT AS row_count, max(period_date) AS last_period
FROM h WHERE registry_code IS NOT NULL AND registry_code NOT IN (SELECT code FROM payers WHERE code IS NOT NULL)
GROUP BY registry_code
"""

TAX_REVISIONS_SQL = f"""
WITH t AS ({silver.stg_tax_company_quarter_sql(("period_quarter",))})
SELECT registry_code, year, quarter, count(DISTINCT period_quarter)::BIGINT AS periods,
       count(DISTINCT (turnover_eur, state_taxes_eur, labour_taxes_eur, employees_cnt))::BIGINT AS versions,
       min(turnover_eur) AS min_turnover_eur, max(turnover_eur) AS max_turnover_eur
FROM t WHERE registry_code IS NOT NULL AND year IS NOT NULL
GROUP BY registry_code, year, quarter
HAVING count(DISTINCT (turnover_eur, state_taxes_eur, labour_taxes_eur, employees_cnt)) >= 2
"""

COMPACT_BRONZE_LATEST_SQL = """
SELECT period_date, source_url, source_file, raw_json, record_hash, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY period_date, record_hash
                               ORDER BY ingested_at DESC, source_url, source_file) AS n
  FROM housing_raw
) WHERE n = 1
"""
