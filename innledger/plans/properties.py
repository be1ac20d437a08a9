"""Lasting identities of properties, and how supply changes with them.

A property is registered under its owner's code and its name, so a new name
makes a new entry.  An entry that ends when another of the same owner begins at
the same address is that property under its old name.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from innledger.functions import columns as C
from innledger.operators.graph import connected_components
from innledger.plans import silver
from innledger.plans.snapshots import CURRENT_REGISTER_SQL, current_register
from innledger.sources.tables import read_source
from innledger.storage import stored


@F.pandas_udf(StringType())
def _nfkc(text: pd.Series) -> pd.Series:
    return text.str.normalize("NFKC")


def tidy(text: Column | str) -> Column:
    """NFKC form in lower case with single spaces; NULL gives ''."""
    flat = F.regexp_replace(F.lower(_nfkc(text)), C.ASCII_SPACE_CLASS + "+", " ")
    return F.coalesce(F.trim(flat), F.lit(""))


def load_steps(periods: DataFrame) -> DataFrame:
    """``period_date, step``: the loads in order, numbered from 1; one row per load."""
    return periods.select("period_date").distinct().select("period_date", F.row_number().over(Window.orderBy("period_date")).alias("step"))


def property_identity(housing: DataFrame) -> DataFrame:
    """``bk_lower, identity_bk, first_period, last_period`` for every registered name of a property.

    Names that differ only in case, spacing or character form are one entry.
    Two entries of an owner are linked when they share an address and one begins
    with the load after the other's last; all that links connect is one
    property, known by the least of its keys.
    """
    rows = housing.where(F.col("property_bk").isNotNull())
    names = rows.groupBy(F.lower(C.business_key("property_bk", "name")).alias("bk_lower"), F.lower("property_bk").alias("owner"), "name", "address").agg(
        F.collect_set("period_date").alias("periods"))  # as many as there are loads
    names = names.withColumns({"entry": F.concat("owner", F.lit("\n"), tidy("name")), "address": tidy("address")})
    names = stored(names.select("bk_lower", "owner", "entry", "address", "periods"), "property-names")
    steps = load_steps(names.select(F.explode("periods").alias("period_date")))
    spans = names.groupBy("entry").agg(F.min(F.array_min("periods")).alias("first_period"), F.max(F.array_max("periods")).alias("last_period"))
    step_of = lambda period, name: steps.select(F.col("period_date").alias(period), F.col("step").alias(name))
    spans = spans.join(step_of("first_period", "first"), "first_period").join(step_of("last_period", "last"), "last_period")
    placed = names.where("address <> ''").select("entry", "owner", "address").distinct().join(spans, "entry")
    # whoever leaves an address meets whoever comes there next; both are linked to the least of them
    turns = placed.select("entry", "owner", "address", F.inline(F.array(
        F.struct((F.col("last") + 1).alias("step"), F.lit(False).alias("comes")), F.struct(F.col("first").alias("step"), F.lit(True).alias("comes")))))
    meeting = ["owner", "address", "step"]
    meetings = turns.groupBy(*meeting).agg(F.min("entry").alias("least"), F.bool_and("comes").alias("_all"), F.bool_or("comes").alias("_any"))
    meetings = stored(meetings.where("_any and not _all").drop("_all", "_any"), "property-renames")
    links = turns.join(meetings, meeting).select(F.col("entry").alias("a"), F.col("least").alias("b"))
    renamed = connected_components(links, "property-links")
    known = names.join(renamed, F.col("entry") == F.col("node"), "left").select(
        "bk_lower", F.coalesce("component", "entry").alias("property"), F.array_min("periods").alias("_first"), F.array_max("periods").alias("_last"))
    lasting = known.groupBy("property").agg(F.min("bk_lower").alias("identity_bk"), F.min("_first").alias("first_period"), F.max("_last").alias("last_period"))
    return known.select("bk_lower", "property").distinct().join(lasting, "property").select("bk_lower", "identity_bk", "first_period", "last_period")


def supply_changes_by_region(housing: DataFrame, identities: DataFrame) -> DataFrame:
    """Properties and beds opened, closed and open per region and load, but for the first load.

    A property is open from its first to its last load, so a missed load closes
    nothing; it counts in its newest region with its newest beds.  What is open
    is the running sum of what opened less what closed.
    """
    newest = current_register(housing).join(identities, "bk_lower").groupBy("identity_bk", "first_period", "last_period").agg(
        F.min_by(F.struct("region", "beds_total"), F.struct(-F.unix_date("period_date"), F.col("bk_lower"))).alias("_newest"))
    steps = stored(load_steps(housing.where(F.col("property_bk").isNotNull())), "register-loads")
    step_of = lambda period, name: steps.select(F.col("period_date").alias(period), F.col("step").alias(name))
    spans = newest.join(step_of("first_period", "first"), "first_period").join(step_of("last_period", "last"), "last_period")
    region, beds = C.normalize_text("_newest.region", lower=True, blank=F.lit("")), F.col("_newest.beds_total").cast("long")
    change = lambda step, way: F.struct(step.alias("step"), F.lit(way).alias("way"))
    events = spans.select(region.alias("region"), beds.alias("beds"), F.inline(F.array(change(F.col("first"), 1), change(F.col("last") + 1, -1))))
    total = lambda value, way, name: F.sum(F.when(F.col("way") == way, value).otherwise(0)).alias(name)
    changes = stored(events.groupBy("region", "step").agg(
        total(F.lit(1), 1, "properties_opened"), total(F.lit(1), -1, "properties_closed"),
        total(F.col("beds"), 1, "beds_opened"), total(F.col("beds"), -1, "beds_closed")), "supply-changes")
    loads = steps.count()
    every = changes.select("region").distinct().select("region", F.explode(F.sequence(F.lit(1), F.lit(loads))).alias("step")) if loads else changes.select("region", "step")
    counts = ["properties_opened", "properties_closed", "beds_opened", "beds_closed"]
    full = every.join(changes, ["region", "step"], "left").fillna(0, counts)
    so_far = Window.partitionBy("region").orderBy("step")
    still = lambda what: F.sum(F.col(f"{what}_opened") - F.col(f"{what}_closed")).over(so_far).alias(f"{what}_open")
    full = full.select("region", "step", *counts, still("properties"), still("beds"))
    return full.where("step > 1").join(steps, "step").select(
        "region", "period_date", "properties_open", "properties_opened", "properties_closed", "beds_open", "beds_opened", "beds_closed")


# ---- jobs over a folder of source tables ----

def property_identity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return property_identity(silver.stg_housing_accommodation(read_source(spark, source_dir, "housing_raw")))


def supply_changes_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    housing = silver.stg_housing_accommodation(read_source(spark, source_dir, "housing_raw"))
    kept = ["property_bk", "name", "address", "category", "type", "stars", "booking_link", "beds_total", "region", "island", "period_date", "ingested_at"]
    housing = stored(housing.select(*kept), "register-rows")
    return supply_changes_by_region(housing, stored(property_identity(housing), "property-identities"))


# ---- reference SQL (DuckDB, source tables registered as views by name) ----

_TIDY_SQL = r"trim(regexp_replace(lower(nfc_normalize(replace(coalesce({}, ''), chr(160), ' '))), '[ \t\n\x0B\f\r]+', ' ', 'g'))"

_IDENTITIES_SQL = f"""
WITH RECURSIVE rows AS (
  SELECT lower(property_bk || '|' || coalesce(name, '')) AS bk_lower, lower(property_bk) AS owner, {_TIDY_SQL.format("name")} AS name,
         {_TIDY_SQL.format("address")} AS address, period_date
  FROM ({silver.STG_HOUSING_ACCOMMODATION_SQL}) WHERE property_bk IS NOT NULL
), loads AS (SELECT period_date, row_number() OVER (ORDER BY period_date) AS step FROM (SELECT DISTINCT period_date FROM rows)
), entries AS (
  SELECT owner, name, min(step) AS a, max(step) AS b, list_distinct(list(address) FILTER (address <> '')) AS addresses
  FROM rows JOIN loads USING (period_date) GROUP BY owner, name
), links AS (
  SELECT x.owner, x.name AS one, y.name AS two FROM entries x JOIN entries y USING (owner)
  WHERE (x.b + 1 = y.a OR y.b + 1 = x.a) AND list_has_any(x.addresses, y.addresses)
), reached AS (
  SELECT owner, name, name AS other FROM entries UNION SELECT r.owner, r.name, l.two FROM reached r JOIN links l ON l.owner = r.owner AND l.one = r.other
), spans AS (
  SELECT r.owner, r.name, min(bk_lower) AS identity_bk, min(period_date) AS first_period, max(period_date) AS last_period
  FROM reached r JOIN rows o ON o.owner = r.owner AND o.name = r.other GROUP BY r.owner, r.name
), identities AS (SELECT DISTINCT bk_lower, identity_bk, first_period, last_period FROM rows JOIN spans USING (owner, name))
"""

PROPERTY_IDENTITY_SQL = _IDENTITIES_SQL + "SELECT * FROM identities"

SUPPLY_CHANGES_BY_REGION_SQL = _IDENTITIES_SQL + f""",
properties AS (
  SELECT DISTINCT ON (identity_bk) identity_bk, first_period, last_period, beds_total,
         coalesce(lower(regexp_replace(region, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')), '') AS region
  FROM ({CURRENT_REGISTER_SQL}) JOIN identities USING (bk_lower) ORDER BY identity_bk, period_date DESC, bk_lower
), stays AS (
  SELECT p.*, a.step AS a, b.step AS b FROM properties p JOIN loads a ON a.period_date = first_period JOIN loads b ON b.period_date = last_period
)
SELECT region, period_date, count(*) FILTER (step BETWEEN a AND b), count(*) FILTER (step = a), count(*) FILTER (step = b + 1),
       coalesce(sum(beds_total) FILTER (step BETWEEN a AND b), 0)::BIGINT, coalesce(sum(beds_total) FILTER (step = a), 0)::BIGINT,
       coalesce(sum(beds_total) FILTER (step = b + 1), 0)::BIGINT
FROM stays, loads WHERE step > 1 GROUP BY region, period_date
"""
