"""How capacity, place and characteristics go with the turnover of accommodation companies.

All analyses count every property and every company figure once per quarter,
from its newest load.  An observation is a company's quarter with beds and
turnover; companies that reported nothing, or have no beds, say nothing about
turnover per bed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.functions.columns import ratio
from innledger.operators.order import group_medians, running_total
from innledger.operators.regression import ridge_effects
from innledger.plans.gold import (DIM_ACCOMMODATION_SQL, DIM_COMPANY_SQL, FACT_ACCOMMODATION_LATEST_LOAD_SQL, FACT_COMPANY_QUARTER_LATEST_LOAD_SQL,
                                  Warehouse)
from innledger.storage import stored


def observations(capacity: DataFrame, company: DataFrame) -> DataFrame:
    """``company_sk, quarter_sk, beds, turnover_eur`` where both are above 0 (NULL keys join nothing)."""
    beds = capacity.groupBy("company_sk", "quarter_sk").agg(F.sum("beds_total").alias("beds"))
    joined = beds.join(company.select("company_sk", "quarter_sk", "turnover_eur"), ["company_sk", "quarter_sk"])
    return joined.where("beds > 0 and turnover_eur > 0")


def capacity_turnover_relation(observed: DataFrame) -> DataFrame:
    """Per quarter the companies, their median turnover per bed, and how turnover rises with beds.

    ``elasticity`` says by what percentage turnover is higher where beds are 1%
    more; it is NULL when all companies have the same beds, and so is the
    correlation, which also needs turnovers that differ.
    """
    x, y = F.log("beds"), F.log(F.col("turnover_eur").cast("double"))
    varied = lambda c: F.min(c) < F.max(c)
    stats = observed.groupBy("quarter_sk").agg(
        F.count("*").alias("companies"), F.when(varied("beds"), F.regr_slope(y, x)).alias("elasticity"),
        F.when(varied("beds") & varied("turnover_eur"), F.corr(x, y)).alias("correlation"))
    per_bed = observed.select("quarter_sk", ratio(F.col("turnover_eur"), F.col("beds")).alias("per_bed"))
    medians = group_medians(per_bed, ["quarter_sk"], "per_bed", "median_turnover_per_bed")
    return stats.join(medians, "quarter_sk").select("quarter_sk", "companies", "median_turnover_per_bed", "elasticity", "correlation")


def _accommodation_companies(capacity: DataFrame, company: DataFrame) -> DataFrame:
    """The company fact's rows of companies that have properties in any quarter."""
    return company.join(capacity.select("company_sk").distinct(), "company_sk", "left_semi")


def with_year_before(company: DataFrame) -> DataFrame:
    """Add ``before``: the company's turnover in the same quarter a year earlier, or NULL."""
    earlier = company.select("company_sk", (F.col("quarter_sk") + 10).alias("quarter_sk"), F.col("turnover_eur").alias("before"))
    return company.join(earlier, ["company_sk", "quarter_sk"], "left")


def accommodation_growth_by_county(capacity: DataFrame, company: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Turnover against the same quarter a year earlier, per county, over companies that reported both.

    A company counts once under each county of its current versions; NULL is a group of its own.
    """
    compared = with_year_before(_accommodation_companies(capacity, company)).where("turnover_eur > 0 and before > 0")
    counties = dim_company.where("is_current").select("company_sk", "county").distinct()
    sums = compared.join(counties, "company_sk").groupBy("county", "quarter_sk").agg(
        F.count("*").alias("companies"), F.sum("turnover_eur").cast("decimal(28,2)").alias("turnover_eur"),
        F.sum("before").cast("decimal(28,2)").alias("turnover_year_before_eur"))
    return sums.withColumn("turnover_ratio", ratio(F.col("turnover_eur"), F.col("turnover_year_before_eur")))


def fill_unreported_turnover(capacity: DataFrame, company: DataFrame) -> DataFrame:
    """Company quarters with ``expected_turnover_eur``: last year's turnover times the quarter's growth where nothing is reported.

    Growth is taken over companies that reported both quarters.  Estimates never build on estimates.
    """
    rows = stored(with_year_before(_accommodation_companies(capacity, company)), "turnover-year-before")
    both = rows.where("turnover_eur > 0 and before > 0")
    growth = both.groupBy("quarter_sk").agg(ratio(F.sum("turnover_eur"), F.sum("before")).alias("growth"))
    missing = (F.col("turnover_eur") == 0) & F.coalesce(F.col("before") > 0, F.lit(False)) & F.col("growth").isNotNull()
    turnover = F.col("turnover_eur").cast("double")
    return rows.join(growth, "quarter_sk", "left").select(
        "company_sk", "quarter_sk", "turnover_eur",
        F.when(missing, F.col("growth") * F.col("before").cast("double")).otherwise(turnover).alias("expected_turnover_eur"),
        missing.alias("estimated"))


def company_benchmark(capacity: DataFrame, observed: DataFrame, dim_company: DataFrame, dim_accommodation: DataFrame) -> DataFrame:
    """Each company's turnover per bed among companies with the same main property type in that quarter.

    The main type holds most of the company's beds, ties to the least; '' stands
    for properties without a current type.  Equal companies share a rank.
    """
    types = (dim_accommodation.where("is_current").groupBy("accommodation_sk").agg(F.min("type").alias("type")))
    beds = (capacity.join(types, "accommodation_sk", "left").groupBy("company_sk", "quarter_sk", F.coalesce("type", F.lit("")).alias("type"))
            .agg(F.sum("beds_total").alias("_beds")))
    main = beds.groupBy("company_sk", "quarter_sk").agg(F.min_by("type", F.struct(-F.col("_beds"), F.col("type"))).alias("type"))
    ids = dim_company.groupBy("company_sk").agg(F.min("company_id").alias("company_id"))
    rows = observed.join(main, ["company_sk", "quarter_sk"]).join(ids, "company_sk").select(
        "company_id", "quarter_sk", "type", "beds", ratio(F.col("turnover_eur"), F.col("beds")).alias("turnover_per_bed"))
    rows = stored(rows.withColumns({"_one": F.lit(1), "_order": -F.col("turnover_per_bed")}), "benchmark-companies")
    peers = ["quarter_sk", "type"]
    placed = running_total(rows, "_one", ["_order"], "benchmark-order", within=peers, before="_place")
    placed = stored(placed, "benchmark-places")
    # a value's rank is the first place it takes
    ranks = placed.groupBy(*peers, "turnover_per_bed").agg((F.min("_place") + 1).alias("peer_rank"))
    groups = placed.groupBy(*peers).agg(F.count("*").alias("peers"))
    medians = group_medians(rows, peers, "turnover_per_bed", "peer_median")
    return (placed.join(ranks, [*peers, "turnover_per_bed"]).join(groups, peers).join(medians, peers)
            .select("company_id", "quarter_sk", "type", "beds", "turnover_per_bed", "peers", "peer_rank", "peer_median"))


def characteristic_shares(capacity: DataFrame, observed: DataFrame, dim_accommodation: DataFrame, dim_geography: DataFrame,
                          bridge: DataFrame, dim_feature: DataFrame) -> DataFrame:
    """``company_sk, quarter_sk, kind, value, share``: what part of a company's beds has a characteristic in a quarter.

    Characteristics are the quarter itself, property types, regions and features; NULL and '' are none.
    """
    labels = lambda df, key, kind, value: df.select(key, F.lit(kind).alias("kind"), F.col(value).alias("value")).where("value <> ''").distinct()
    types = labels(dim_accommodation.where("is_current"), "accommodation_sk", "type", "type")
    features = labels(bridge.join(dim_feature, "feature_sk"), "accommodation_sk", "feature", "name")
    regions = labels(dim_geography, "geo_sk", "region", "region")
    keys = ["company_sk", "quarter_sk"]
    places = capacity.where("beds_total > 0").join(observed.select(*keys, "beds"), keys)
    named = places.join(types.unionByName(features), "accommodation_sk").select(*keys, "kind", "value", "beds_total", "beds")
    named = named.unionByName(places.join(regions, "geo_sk").select(named.columns))
    shares = named.groupBy(*keys, "kind", "value").agg((F.sum("beds_total") / F.max("beds")).alias("share"))
    quarters = observed.select(*keys, F.lit("quarter").alias("kind"), F.col("quarter_sk").cast("string").alias("value"), F.lit(1.0).alias("share"))
    return shares.unionByName(quarters)


def attractive_characteristics(shares: DataFrame, observed: DataFrame) -> DataFrame:
    """How much higher the logarithm of turnover per bed is with each characteristic, all others being equal.

    ``companies`` counts those that have it in any quarter.
    """
    row, variable = F.struct("company_sk", "quarter_sk").alias("row"), F.struct("kind", "value").alias("variable")
    shares = stored(shares.where("share > 0").select(row, variable, F.col("share").alias("x")), "characteristic-shares")
    targets = observed.select(row, F.log(ratio(F.col("turnover_eur"), F.col("beds"))).alias("y"))
    effects = ridge_effects(shares, targets)
    companies = shares.groupBy("variable").agg(F.count_distinct("row.company_sk").alias("companies"))
    return effects.join(companies, "variable").select("variable.kind", "variable.value", "effect", "companies")


# ---- jobs over a folder of source tables ----

def _observed(w: Warehouse) -> DataFrame:
    return stored(observations(w.fact_accommodation_latest, w.fact_company_latest), "company-observations")


def capacity_turnover_relation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return capacity_turnover_relation(_observed(Warehouse(spark, source_dir)))


def accommodation_growth_by_county_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return accommodation_growth_by_county(w.fact_accommodation_latest, w.fact_company_latest, w.dim_company)


def fill_unreported_turnover_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return fill_unreported_turnover(w.fact_accommodation_latest, w.fact_company_latest)


def company_benchmark_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    capacity = stored(w.fact_accommodation_latest, "capacity-latest")
    observed = stored(observations(capacity, w.fact_company_latest), "company-observations")
    return company_benchmark(capacity, observed, w.dim_company, w.dim_accommodation)


def attractive_characteristics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    capacity = stored(w.fact_accommodation_latest, "capacity-latest")
    observed = stored(observations(capacity, w.fact_company_latest), "company-observations")
    shares = characteristic_shares(capacity, observed, w.dim_accommodation, w.dim_geography, w.bridge_match_name, w.dim_feature)
    return attractive_characteristics(shares, observed)


# ---- reference SQL (DuckDB, source tables registered as views by name) ----

_FACTS_SQL = f"""
WITH f AS ({FACT_ACCOMMODATION_LATEST_LOAD_SQL}), c AS ({FACT_COMPANY_QUARTER_LATEST_LOAD_SQL}), dc AS ({DIM_COMPANY_SQL}),
obs AS (
  SELECT b.company_sk, b.quarter_sk, b.beds, c.turnover_eur, c.turnover_eur::DOUBLE / b.beds AS per_bed
  FROM (SELECT company_sk, quarter_sk, sum(beds_total)::BIGINT AS beds FROM f GROUP BY ALL) b JOIN c USING (company_sk, quarter_sk)
  WHERE b.beds > 0 AND c.turnover_eur > 0
),
owners AS (SELECT * FROM c WHERE company_sk IN (SELECT company_sk FROM f WHERE company_sk IS NOT NULL)),
years AS (
  SELECT n.*, o.turnover_eur AS before FROM owners n LEFT JOIN owners o ON o.company_sk = n.company_sk AND o.quarter_sk = n.quarter_sk - 10
)
"""

CAPACITY_TURNOVER_RELATION_SQL = _FACTS_SQL + """
SELECT quarter_sk, count(*) AS companies, median(per_bed) AS median_turnover_per_bed,
       CASE WHEN min(beds) < max(beds) THEN regr_slope(ln(turnover_eur::DOUBLE), ln(beds)) END AS elasticity,
       CASE WHEN min(beds) < max(beds) AND min(turnover_eur) < max(turnover_eur) THEN corr(ln(turnover_eur::DOUBLE), ln(beds)) END AS correlation
FROM obs GROUP BY quarter_sk
"""

ACCOMMODATION_GROWTH_BY_COUNTY_SQL = _FACTS_SQL + """
SELECT county, quarter_sk, count(*) AS companies, sum(turnover_eur)::DECIMAL(28,2) AS turnover_eur,
       sum(before)::DECIMAL(28,2) AS turnover_year_before_eur, sum(turnover_eur)::DOUBLE / sum(before)::DOUBLE AS turnover_ratio
FROM years JOIN (SELECT DISTINCT company_sk, county FROM dc WHERE is_current) USING (company_sk)
WHERE turnover_eur > 0 AND before > 0 GROUP BY county, quarter_sk
"""

FILL_UNREPORTED_TURNOVER_SQL = _FACTS_SQL + """,
growth AS (
  SELECT quarter_sk, sum(turnover_eur)::DOUBLE / sum(before)::DOUBLE AS growth FROM years WHERE turnover_eur > 0 AND before > 0 GROUP BY quarter_sk
)
SELECT company_sk, quarter_sk, turnover_eur,
       CASE WHEN turnover_eur = 0 AND before > 0 AND growth IS NOT NULL THEN growth * before::DOUBLE ELSE turnover_eur::DOUBLE END,
       coalesce(turnover_eur = 0 AND before > 0 AND growth IS NOT NULL, false)
FROM years LEFT JOIN growth USING (quarter_sk)
"""

COMPANY_BENCHMARK_SQL = _FACTS_SQL + f""",
types AS (SELECT accommodation_sk, min(type) AS type FROM ({DIM_ACCOMMODATION_SQL}) WHERE is_current GROUP BY accommodation_sk),
main AS (
  SELECT company_sk, quarter_sk, coalesce(type, '') AS type,
         row_number() OVER (PARTITION BY company_sk, quarter_sk ORDER BY sum(beds_total) DESC, coalesce(type, '')) AS n
  FROM f LEFT JOIN types USING (accommodation_sk) GROUP BY company_sk, quarter_sk, coalesce(type, '')
),
peers AS (SELECT * FROM obs JOIN main USING (company_sk, quarter_sk) JOIN (SELECT DISTINCT company_sk, company_id FROM dc) USING (company_sk) WHERE n = 1)
SELECT company_id, quarter_sk, type, beds, per_bed, count(*) OVER g, rank() OVER (PARTITION BY quarter_sk, type ORDER BY per_bed DESC), median(per_bed) OVER g
FROM peers WINDOW g AS (PARTITION BY quarter_sk, type)
"""
