"""History-tracked company and property records (SCD2) and lookups over them.

* ``company_snapshot`` / ``accommodation_snapshot`` merge the current silver
  records into a stored history at a run time;
* ``replay_*_history`` rebuild a history from nothing as if a snapshot had
  run after every load, in one windowed pass instead of one job per load;
* ``*_as_of`` pick each key's version valid at a moment;
* ``company_change_log`` and ``current_register`` explain what changed and
  what the merge currently sees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innledger import storage
from innledger.functions import columns as C
from innledger.operators.clean import newest_per_key
from innledger.operators.history import replay_history, scd2_merge
from innledger.operators.relate import as_of_lookup
from innledger.plans import silver
from innledger.sources.tables import read_source

COMPANY_TRACKED = silver.TRACKED_COMPANY
PROPERTY_TRACKED = ["name", "category", "type", "stars", "booking_link", "facebook", "instagram", "tiktok",
                    "seasonal_flag"]
COMPANY_HISTORY_COLUMNS = ["scd_id", "registry_code", *COMPANY_TRACKED, "valid_from", "valid_to"]
PROPERTY_HISTORY_COLUMNS = ["scd_id", "accommodation_bk", "property_bk", *PROPERTY_TRACKED, "valid_from", "valid_to"]


def property_source(housing: DataFrame) -> DataFrame:
    """Newest silver record per lower-cased property key, as the merge compares it.

    Newest means greatest load time, then register month, then greatest
    tuple of tracked values.
    """
    rows = housing.where(F.col("property_bk").isNotNull()).select(
        F.lower(C.business_key("property_bk", "name")).alias("_mk"),
        C.business_key("property_bk", "name").alias("accommodation_bk"),
        "property_bk", "name", "category", "type", "stars", "booking_link", "facebook", "instagram", "tiktok",
        F.col("seasonal_flag_raw").alias("seasonal_flag"), "ingested_at", "period_date",
    )
    newest = newest_per_key(rows, ["_mk"], ["ingested_at", "period_date", *PROPERTY_TRACKED])
    return newest.drop("_mk", "ingested_at", "period_date")


def company_snapshot(history: DataFrame, current: DataFrame, run_time) -> DataFrame:
    """Merge one record per registry code into the company history at ``run_time``."""
    src = current.select("registry_code", *COMPANY_TRACKED)
    out = scd2_merge(history.select(*COMPANY_HISTORY_COLUMNS), src, key="registry_code",
                     tracked=COMPANY_TRACKED, run_time=run_time)
    return out.select(*COMPANY_HISTORY_COLUMNS)


def accommodation_snapshot(history: DataFrame, housing: DataFrame, run_time) -> DataFrame:
    """Merge the newest register record of every property into the property history.

    Stored keys match the source ignoring case; identical stored rows count
    once and rows with a NULL key are kept as they are.
    """
    out = scd2_merge(history.select(*PROPERTY_HISTORY_COLUMNS), property_source(housing), key="accommodation_bk",
                     tracked=PROPERTY_TRACKED, run_time=run_time, match_key=F.lower, distinct_history=True)
    return out.select(*PROPERTY_HISTORY_COLUMNS)


def _steps(periods: DataFrame, period: str, months: int) -> DataFrame:
    # one row per load period: a handful of rows, ranked in a single small partition
    distinct = periods.select(period).where(F.col(period).isNotNull()).distinct()
    return distinct.select(
        period,
        F.dense_rank().over(Window.orderBy(period)).alias("step"),
        F.add_months(F.col(period), months).cast("timestamp_ntz").alias("run_time"),
    )


def replay_company_history(tax_raw: DataFrame, housing_raw: DataFrame) -> DataFrame:
    """Company history after one snapshot per tax period, from an empty start.

    The source of period P is the latest-record model over P's tax rows and
    the register rows of the three months from P; each run is at P plus
    three months, and a company absent from a period is closed then.
    """
    steps = _steps(tax_raw, "period_quarter", 3)
    tax = silver.stg_tax_company_quarter(tax_raw, keep=("period_quarter",))
    housing = silver.stg_housing_accommodation(housing_raw).withColumn(
        "period_quarter", F.trunc("period_date", "quarter"))
    current = silver.stg_company_latest(tax, housing, by=("period_quarter",))
    snaps = current.join(F.broadcast(steps.select("period_quarter", "step")), "period_quarter")
    out = replay_history(snaps, steps.select("step", "run_time"), match_key="registry_code",
                         tracked=COMPANY_TRACKED, carry=[])
    return out.select(*COMPANY_HISTORY_COLUMNS)


def replay_accommodation_history(housing_raw: DataFrame) -> DataFrame:
    """Property history after one snapshot per register month, from an empty start."""
    steps = _steps(housing_raw, "period_date", 1)
    housing = silver.stg_housing_accommodation(housing_raw)
    rows = housing.where(F.col("property_bk").isNotNull()).select(
        "period_date",
        F.lower(C.business_key("property_bk", "name")).alias("_mk"),
        C.business_key("property_bk", "name").alias("accommodation_bk"),
        "property_bk", "name", "category", "type", "stars", "booking_link", "facebook", "instagram", "tiktok",
        F.col("seasonal_flag_raw").alias("seasonal_flag"), "ingested_at",
    )
    newest = newest_per_key(rows, ["period_date", "_mk"], ["ingested_at", *PROPERTY_TRACKED])
    snaps = newest.join(F.broadcast(steps.select("period_date", "step")), "period_date")
    out = replay_history(snaps, steps.select("step", "run_time"), match_key="_mk", tracked=PROPERTY_TRACKED,
                         carry=["accommodation_bk", "property_bk"], key_for_id="accommodation_bk")
    return out.select(*PROPERTY_HISTORY_COLUMNS)


def company_as_of(history: DataFrame, at) -> DataFrame:
    """Each company's version valid at ``at``, else its earliest version (``matched`` false)."""
    t = F.lit(at).cast("timestamp_ntz")
    probes = history.select("registry_code", t.alias("_at"))
    value = F.struct("scd_id", "name", "activity", "county", "valid_from", "valid_to")
    out = as_of_lookup(probes, history, key="registry_code", at="_at", valid_from="valid_from",
                       valid_to="valid_to", value=value, value_name="_v", tie=["scd_id"], matched_name="matched")
    return out.select("registry_code", *[F.col("_v").getField(c).alias(c) for c in
                                         ("scd_id", "name", "activity", "county", "valid_from", "valid_to")],
                      "matched")


def accommodation_as_of(history: DataFrame, at) -> DataFrame:
    """Each property's version valid at ``at`` (keys compared lower-cased), else its earliest."""
    t = F.lit(at).cast("timestamp_ntz")
    h = history.where(F.col("accommodation_bk").isNotNull()).withColumn("bk_lower", F.lower("accommodation_bk"))
    probes = h.select("bk_lower", t.alias("_at"))
    value = F.struct("scd_id", "name", "type", "stars", "valid_from", "valid_to")
    out = as_of_lookup(probes, h, key="bk_lower", at="_at", valid_from="valid_from", valid_to="valid_to",
                       value=value, value_name="_v", tie=["scd_id"], matched_name="matched")
    return out.select("bk_lower", *[F.col("_v").getField(c).alias(c) for c in
                                    ("scd_id", "name", "type", "stars", "valid_from", "valid_to")], "matched")


def company_change_log(history: DataFrame) -> DataFrame:
    """One row per version with a predecessor: which tracked columns changed, and any gap."""
    w = Window.partitionBy("registry_code").orderBy("valid_from", "scd_id")
    prev = {c: F.lag(c).over(w) for c in COMPANY_TRACKED}
    has_prev = F.lag("scd_id").over(w).isNotNull()
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(prev[c]), F.lit(c)) for c in COMPANY_TRACKED]))
    prev_to = F.lag("valid_to").over(w)
    gap = prev_to.isNull() | (prev_to != F.col("valid_from"))
    out = history.select("registry_code", F.col("valid_from").alias("changed_at"), changed.alias("changed_columns"),
                         gap.alias("gap"), has_prev.alias("_has_prev"))
    return out.where("_has_prev").drop("_has_prev")


def current_register(housing: DataFrame) -> DataFrame:
    """The newest silver record of every property (by lower-cased owner code and name)."""
    rows = housing.where(F.col("property_bk").isNotNull()).select(
        F.lower(C.business_key("property_bk", "name")).alias("bk_lower"),
        "property_bk", "name", "category", "type", "stars", "booking_link", "beds_total", "region", "island",
        "period_date", "ingested_at",
    )
    newest = newest_per_key(rows, ["bk_lower"], ["ingested_at", "period_date", "name", "category", "type", "stars",
                                                 "booking_link"])
    return newest.select("bk_lower", "property_bk", "name", "type", "stars", "beds_total", "region", "island",
                         "period_date")


# ---- jobs over a folder of source tables ----

def default_run_time(history: DataFrame) -> dt.datetime:
    """Midnight after the newest stored ``valid_from`` (a run later than every version)."""
    newest = storage.max_value(history, "valid_from")
    if newest is None:
        return dt.datetime(2000, 1, 1)
    return dt.datetime(newest.year, newest.month, newest.day) + dt.timedelta(days=1)


def company_snapshot_job(spark: SparkSession, source_dir: str, run_time=None, root: str | None = None) -> DataFrame:
    history = read_source(spark, source_dir, "company_history")
    r = run_time or default_run_time(history)
    current = silver.stg_company_latest(silver.stg_tax_company_quarter(read_source(spark, source_dir, "tax_raw")),
                                        silver.stg_housing_accommodation(read_source(spark, source_dir, "housing_raw")))
    table = storage.VersionedTable(spark, storage.table_path(spark, "history/company_history", root))
    return table.write(company_snapshot(history, current, r), sort_by=["registry_code", "valid_from"])


def accommodation_snapshot_job(spark: SparkSession, source_dir: str, run_time=None,
                               root: str | None = None) -> DataFrame:
    history = read_source(spark, source_dir, "property_history")
    r = run_time or default_run_time(history)
    housing = silver.stg_housing_accommodation(read_source(spark, source_dir, "housing_raw"))
    table = storage.VersionedTable(spark, storage.table_path(spark, "history/property_history", root))
    return table.write(accommodation_snapshot(history, housing, r))


def replay_company_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return replay_company_history(read_source(spark, source_dir, "tax_raw"),
                                  read_source(spark, source_dir, "housing_raw"))


def replay_accommodation_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return replay_accommodation_history(read_source(spark, source_dir, "housing_raw"))


DEFAULT_AS_OF = dt.datetime(2025, 1, 1)


def company_as_of_job(spark: SparkSession, source_dir: str, at=DEFAULT_AS_OF) -> DataFrame:
    return company_as_of(read_source(spark, source_dir, "company_history"), at)


def accommodation_as_of_job(spark: SparkSession, source_dir: str, at=DEFAULT_AS_OF) -> DataFrame:
    return accommodation_as_of(read_source(spark, source_dir, "property_history"), at)


def company_change_log_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return company_change_log(read_source(spark, source_dir, "company_history"))


def current_register_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_register(silver.stg_housing_accommodation(read_source(spark, source_dir, "housing_raw")))


# ---- reference SQL (DuckDB, source tables registered as views by name) ----

COMPANY_CHANGE_LOG_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY registry_code ORDER BY valid_from, scd_id) AS n FROM company_history
)
SELECT cur.registry_code, cur.valid_from AS changed_at,
       list_filter([
         CASE WHEN cur.name IS DISTINCT FROM prev.name THEN 'name' END,
         CASE WHEN cur.activity IS DISTINCT FROM prev.activity THEN 'activity' END,
         CASE WHEN cur.website IS DISTINCT FROM prev.website THEN 'website' END,
         CASE WHEN cur.email IS DISTINCT FROM prev.email THEN 'email' END,
         CASE WHEN cur.phone IS DISTINCT FROM prev.phone THEN 'phone' END,
         CASE WHEN cur.address IS DISTINCT FROM prev.address THEN 'address' END,
         CASE WHEN cur.municipality IS DISTINCT FROM prev.municipality THEN 'municipality' END,
         CASE WHEN cur.county IS DISTINCT FROM prev.county THEN 'county' END], lambda x: x IS NOT NULL)
         AS changed_columns,
       prev.valid_to IS NULL OR prev.valid_to <> cur.valid_from AS gap
FROM v cur JOIN v prev ON cur.registry_code = prev.registry_code AND cur.n = prev.n + 1
"""

COMPANY_AS_OF_SQL = """
WITH v AS (
  SELECT *, valid_from <= TIMESTAMP '2025-01-01 00:00:00'
            AND (valid_to IS NULL OR TIMESTAMP '2025-01-01 00:00:00' < valid_to) AS covers
  FROM company_history
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY registry_code ORDER BY
              CASE WHEN covers THEN 0 ELSE 1 END,
              CASE WHEN covers THEN valid_from END DESC, CASE WHEN covers THEN scd_id END DESC,
              valid_from, scd_id) AS pick,
            bool_or(covers) OVER (PARTITION BY registry_code) AS matched
  FROM v
)
SELECT registry_code, scd_id, name, activity, county, valid_from, valid_to, matched FROM ranked WHERE pick = 1
"""

CURRENT_REGISTER_SQL = f"""
WITH h AS ({silver.STG_HOUSING_ACCOMMODATION_SQL}),
k AS (SELECT lower(property_bk || '|' || coalesce(name, '')) AS bk_lower, * FROM h WHERE property_bk IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY bk_lower ORDER BY ingested_at DESC, period_date DESC,
           name DESC NULLS LAST, category DESC NULLS LAST, "type" DESC NULLS LAST, stars DESC NULLS LAST,
           booking_link DESC NULLS LAST) AS n
  FROM k
)
SELECT bk_lower, property_bk, name, "type", stars, beds_total, region, island, period_date FROM r WHERE n = 1
"""

ACCOMMODATION_AS_OF_SQL = """
WITH v AS (
  SELECT lower(accommodation_bk) AS bk_lower, *,
         valid_from <= TIMESTAMP '2025-01-01 00:00:00'
           AND (valid_to IS NULL OR TIMESTAMP '2025-01-01 00:00:00' < valid_to) AS covers
  FROM property_history WHERE accommodation_bk IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bk_lower ORDER BY
              CASE WHEN covers THEN 0 ELSE 1 END,
              CASE WHEN covers THEN valid_from END DESC, CASE WHEN covers THEN scd_id END DESC,
              valid_from, scd_id) AS pick,
            bool_or(covers) OVER (PARTITION BY bk_lower) AS matched
  FROM v
)
SELECT bk_lower, scd_id, name, "type", stars, valid_from, valid_to, matched FROM ranked WHERE pick = 1
"""

_TRACKED_EQUAL_SQL = " AND ".join(f"o.{c} IS NOT DISTINCT FROM s.{c}" for c in COMPANY_TRACKED)

COMPANY_SNAPSHOT_SQL = f"""
WITH s AS ({silver.STG_COMPANY_LATEST_SQL}),
run AS (SELECT date_trunc('day', max(valid_from)) + INTERVAL 1 DAY AS r FROM company_history),
open_rows AS (SELECT * FROM company_history WHERE valid_to IS NULL AND registry_code IS NOT NULL),
kept AS (SELECT o.* FROM open_rows o JOIN s ON o.registry_code = s.registry_code AND {_TRACKED_EQUAL_SQL}),
closed_now AS (
  SELECT o.scd_id, o.registry_code, {", ".join(f"o.{c}" for c in COMPANY_TRACKED)}, o.valid_from,
         (SELECT r FROM run) AS valid_to
  FROM open_rows o WHERE o.scd_id NOT IN (SELECT scd_id FROM kept)
),
opened AS (
  SELECT md5(s.registry_code || '|' || strftime((SELECT r FROM run), '%Y-%m-%d %H:%M:%S')) AS scd_id,
         s.registry_code, {", ".join(f"s.{c}" for c in COMPANY_TRACKED)},
         (SELECT r FROM run) AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
  FROM s WHERE s.registry_code NOT IN (SELECT registry_code FROM kept)
)
SELECT * FROM company_history WHERE NOT (valid_to IS NULL AND registry_code IS NOT NULL)
UNION ALL SELECT * FROM kept
UNION ALL SELECT * FROM closed_now
UNION ALL SELECT * FROM opened
"""

_PROPERTY_EQUAL_SQL = " AND ".join(f'o."{c}" IS NOT DISTINCT FROM s."{c}"' for c in PROPERTY_TRACKED)
_PROPERTY_COLS_SQL = ", ".join(f'"{c}"' for c in PROPERTY_TRACKED)

ACCOMMODATION_SNAPSHOT_SQL = f"""
WITH h AS ({silver.STG_HOUSING_ACCOMMODATION_SQL}),
src_rows AS (
  SELECT lower(property_bk || '|' || coalesce(name, '')) AS mk, property_bk || '|' || coalesce(name, '') AS accommodation_bk,
         property_bk, name, category, "type", stars, booking_link, facebook, instagram, tiktok,
         seasonal_flag_raw AS seasonal_flag, ingested_at, period_date
  FROM h WHERE property_bk IS NOT NULL
),
src AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mk ORDER BY ingested_at DESC, period_date DESC,
                 {", ".join(f'"{c}" DESC NULLS LAST' for c in PROPERTY_TRACKED)}) AS n FROM src_rows) WHERE n = 1
),
run AS (SELECT date_trunc('day', max(valid_from)) + INTERVAL 1 DAY AS r FROM property_history),
hist AS (SELECT DISTINCT * FROM property_history),
open_rows AS (SELECT * FROM hist WHERE valid_to IS NULL AND accommodation_bk IS NOT NULL),
kept AS (SELECT o.* FROM open_rows o JOIN src s ON lower(o.accommodation_bk) = s.mk AND {_PROPERTY_EQUAL_SQL}),
closed_now AS (
  SELECT scd_id, accommodation_bk, property_bk, {_PROPERTY_COLS_SQL}, valid_from, (SELECT r FROM run) AS valid_to
  FROM (SELECT * FROM open_rows EXCEPT SELECT * FROM kept)
),
opened AS (
  SELECT md5(accommodation_bk || '|' || strftime((SELECT r FROM run), '%Y-%m-%d %H:%M:%S')) AS scd_id,
         accommodation_bk, property_bk, {_PROPERTY_COLS_SQL},
         (SELECT r FROM run) AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
  FROM src WHERE mk NOT IN (SELECT lower(accommodation_bk) FROM kept)
)
SELECT * FROM hist WHERE NOT (valid_to IS NULL AND accommodation_bk IS NOT NULL)
UNION ALL SELECT * FROM kept
UNION ALL SELECT * FROM closed_now
UNION ALL SELECT * FROM opened
"""

_TRACKED_PROPERTY_SAME_SQL = " AND ".join(
    f'"{c}" IS NOT DISTINCT FROM lag("{c}") OVER (PARTITION BY mk ORDER BY step)' for c in PROPERTY_TRACKED)

REPLAY_ACCOMMODATION_HISTORY_SQL = f"""
WITH h AS ({silver.STG_HOUSING_ACCOMMODATION_SQL}),
rows AS (
  SELECT period_date, lower(property_bk || '|' || coalesce(name, '')) AS mk,
         property_bk || '|' || coalesce(name, '') AS accommodation_bk, property_bk, {_PROPERTY_COLS_SQL.replace(
             '"seasonal_flag"', 'seasonal_flag_raw AS seasonal_flag')}, ingested_at
  FROM h WHERE property_bk IS NOT NULL
),
snap AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY period_date, mk ORDER BY ingested_at DESC,
                 {", ".join(f'"{c}" DESC NULLS LAST' for c in PROPERTY_TRACKED)}) AS n FROM rows) WHERE n = 1
),
steps AS (
  SELECT period_date, dense_rank() OVER (ORDER BY period_date) AS step,
         CAST(period_date + INTERVAL 1 MONTH AS TIMESTAMP) AS run_time
  FROM (SELECT DISTINCT period_date FROM housing_raw WHERE period_date IS NOT NULL)
),
marked AS (
  SELECT snap.*, steps.step,
         CASE WHEN lag(steps.step) OVER (PARTITION BY mk ORDER BY steps.step) = steps.step - 1
                   AND {_TRACKED_PROPERTY_SAME_SQL.replace("ORDER BY step", "ORDER BY steps.step")}
              THEN 0 ELSE 1 END AS starts
  FROM snap JOIN steps ON snap.period_date = steps.period_date
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY mk ORDER BY step ROWS UNBOUNDED PRECEDING) AS run FROM marked),
versions AS (
  SELECT mk, run, min(step) AS first_step, max(step) AS last_step,
         arg_min(accommodation_bk, step) AS accommodation_bk, arg_min(property_bk, step) AS property_bk,
         {", ".join(f'arg_min("{c}", step) AS "{c}"' for c in PROPERTY_TRACKED)}
  FROM runs GROUP BY mk, run
)
SELECT md5(coalesce(accommodation_bk, '') || '|' || strftime(a.run_time, '%Y-%m-%d %H:%M:%S')) AS scd_id,
       accommodation_bk, property_bk, {", ".join(f'"{c}"' for c in PROPERTY_TRACKED)},
       a.run_time AS valid_from, b.run_time AS valid_to
FROM versions JOIN steps a ON a.step = versions.first_step LEFT JOIN steps b ON b.step = versions.last_step + 1
"""

_COMPANY_SAME_SQL = " AND ".join(
    f"{c} IS NOT DISTINCT FROM lag({c}) OVER (PARTITION BY registry_code ORDER BY steps.step)" for c in COMPANY_TRACKED)

REPLAY_COMPANY_HISTORY_SQL = f"""
WITH t AS ({silver.stg_tax_company_quarter_sql(("period_quarter",))}),
h AS (SELECT date_trunc('quarter', period_date)::DATE AS period_quarter, * FROM ({silver.STG_HOUSING_ACCOMMODATION_SQL})),
tax_side AS (
  SELECT period_quarter, registry_code,
         {", ".join(f"arg_max({c}, ({'ingested_at, year IS NOT NULL, year, quarter, ' + c})) FILTER (WHERE {c} IS NOT NULL) AS {a}"
                    for c, a in (("company_name", "name"), ("activity", "activity"), ("municipality", "municipality"),
                                 ("county", "county")))}
  FROM t WHERE registry_code IS NOT NULL GROUP BY period_quarter, registry_code
),
contacts AS (
  SELECT period_quarter, property_bk AS registry_code,
         {", ".join(f"arg_max({c}, (ingested_at, period_date, {c})) FILTER (WHERE {c} IS NOT NULL) AS {a}"
                    for c, a in (("company_website", "website"), ("company_email", "email"),
                                 ("company_phone", "phone"), ("company_address", "address")))}
  FROM h WHERE property_bk IS NOT NULL GROUP BY period_quarter, property_bk
),
snap AS (
  SELECT tax_side.period_quarter, tax_side.registry_code, name, activity, coalesce(website, '') AS website,
         coalesce(email, '') AS email, coalesce(phone, '') AS phone, coalesce(address, '') AS address,
         municipality, county
  FROM tax_side LEFT JOIN contacts ON tax_side.period_quarter = contacts.period_quarter
                                  AND tax_side.registry_code = contacts.registry_code
),
steps AS (
  SELECT period_quarter, dense_rank() OVER (ORDER BY period_quarter) AS step,
         CAST(period_quarter + INTERVAL 3 MONTH AS TIMESTAMP) AS run_time
  FROM (SELECT DISTINCT period_quarter FROM tax_raw WHERE period_quarter IS NOT NULL)
),
marked AS (
  SELECT snap.*, steps.step,
         CASE WHEN lag(steps.step) OVER (PARTITION BY registry_code ORDER BY steps.step) = steps.step - 1
                   AND {_COMPANY_SAME_SQL} THEN 0 ELSE 1 END AS starts
  FROM snap JOIN steps ON snap.period_quarter = steps.period_quarter
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY registry_code ORDER BY step ROWS UNBOUNDED PRECEDING) AS run
         FROM marked),
versions AS (
  SELECT registry_code, run, min(step) AS first_step, max(step) AS last_step,
         {", ".join(f"arg_min({c}, step) AS {c}" for c in COMPANY_TRACKED)}
  FROM runs GROUP BY registry_code, run
)
SELECT md5(registry_code || '|' || strftime(a.run_time, '%Y-%m-%d %H:%M:%S')) AS scd_id, registry_code,
       {", ".join(COMPANY_TRACKED)}, a.run_time AS valid_from, b.run_time AS valid_to
FROM versions JOIN steps a ON a.step = versions.first_step LEFT JOIN steps b ON b.step = versions.last_step + 1
"""
