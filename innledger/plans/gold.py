"""Gold models: dimensions, the bridge and the two facts, plus fact variants.

Surrogate keys are portable 64-bit hashes of the normalised business key
(:func:`innledger.functions.columns.surrogate_key`), so every version of a
company or property shares its key, and the facts find it with a
point-in-time lookup at the end of each quarter.

Facts are summed to their grain in two steps: first per business key and
quarter (a partial aggregate that also gives the distinct lookup probes),
then, after the key lookups, per surrogate key.  The big inputs are never
joined row by row against a dimension.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger import storage
from innledger.functions import columns as C
from innledger.operators.clean import newest_per_key
from innledger.operators.history import validity
from innledger.operators.relate import as_of_lookup
from innledger.operators.reshape import date_spine
from innledger.plans import silver
from innledger.sources.tables import read_source

CALENDAR_START = "2000-01-01"
CALENDAR_END = "2035-12-31"
COMPANY_ATTRS = ["name", "activity", "website", "email", "phone", "address", "municipality", "county"]
CAPACITIES = ["rooms_cnt", "beds_total", "caravan_spots", "tent_spots"]
TAX_MEASURES = ["turnover_eur", "state_taxes_eur", "labour_taxes_eur", "employees_cnt"]


def dim_company(company_history: DataFrame) -> DataFrame:
    """Every stored company version with a code; ``company_id`` is the code's digits."""
    h = company_history.where(F.col("registry_code").isNotNull())
    company_id = F.regexp_replace("registry_code", "[^0-9]", "")
    return h.select(
        C.surrogate_key(company_id).alias("company_sk"),
        company_id.alias("company_id"),
        *COMPANY_ATTRS,
        *validity(h),
    )


def dim_accommodation(property_history: DataFrame) -> DataFrame:
    """Every stored property version with an owner code, keyed on lower-cased code and name."""
    h = property_history.where(F.col("property_bk").isNotNull())
    bk = F.lower(C.business_key("property_bk", "name"))
    return h.select(
        C.surrogate_key(bk).alias("accommodation_sk"),
        bk.alias("accommodation_bk"),
        F.lower("property_bk").alias("property_bk_norm"),
        C.normalize_text("type").alias("type"),
        C.normalize_text("category").alias("category"),
        F.coalesce(F.col("stars"), F.lit(0)).cast("int").alias("stars"),
        *validity(h),
    )


def dim_feature(features: DataFrame) -> DataFrame:
    """Distinct lower-cased features."""
    names = features.select(F.lower("feature_name").alias("name")).where(F.col("name").isNotNull()).distinct()
    return names.select(C.surrogate_key("name").alias("feature_sk"), "name")


def _place(c: str):
    return C.normalize_text(c, lower=True, blank=F.lit(""))


def dim_geography(housing: DataFrame) -> DataFrame:
    """Distinct normalised (region, island) pairs, '' where missing."""
    pairs = housing.select(_place("region").alias("region"), _place("island").alias("island")).distinct()
    return pairs.select(C.surrogate_key(C.business_key("region", "island")).alias("geo_sk"), "region", "island")


def dim_calendar_quarter(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per quarter between two dates (144 quarters by default)."""
    spine = date_spine(spark, start, end, 3, "quarter_start")
    return spine.select(C.quarter_key("quarter_start").alias("quarter_sk"), F.col("quarter_start").cast("timestamp_ntz").alias("quarter_start"))


def shared_features(dim_acc: DataFrame, features: DataFrame, dim_feat: DataFrame, match_name: bool = False) -> tuple[DataFrame, DataFrame]:
    """The bridge in two short tables: ``accommodation_sk, holder`` and ``holder, feature_sk``, each row once.

    A holder stands for all properties with the same owner code (with
    ``match_name``, the same code and name), which share their features.
    """
    key = "accommodation_bk" if match_name else "property_bk_norm"
    # keys of different owners may read the same once code and name are joined; such a property has several
    current = dim_acc.where("is_current").groupBy("accommodation_sk").agg(F.array_sort(F.collect_set(key)).alias("holder"))
    f = features.where(F.col("property_bk").isNotNull() & F.col("feature_name").isNotNull())
    bk = C.business_key("property_bk", "accommodation_name") if match_name else F.col("property_bk")
    f = f.select(F.lower(bk).alias("_key"), F.lower("feature_name").alias("name")).distinct().join(dim_feat, "name")
    keys = current.select("holder").distinct().select("holder", F.explode("holder").alias("_key"))
    return current, keys.join(f, "_key").select("holder", "feature_sk").distinct()


def bridge_accommodation_feature(dim_acc: DataFrame, features: DataFrame, dim_feat: DataFrame,
                                 match_name: bool = False, block: int = 1_000) -> DataFrame:
    """Distinct (current property, feature) pairs.

    By default a property inherits every feature listed under its owner
    code; ``match_name`` links only features listed under its own code and
    name.

    An owner's pairs are as many as its properties times its features.  They
    are made where they are written and never shuffled; an owner with many is
    dealt out in blocks of about ``block`` properties by ``block`` features.
    The two sides are short, so Spark would put them into a single task, which
    then makes all the pairs; a fixed number of partitions keeps every core busy.
    """
    properties, listed = shared_features(dim_acc, features, dim_feat, match_name)
    blocks = lambda df, name: df.groupBy("holder").agg(F.ceil(F.count("*") / block).cast("int").alias(name))
    large = blocks(properties, "_ps").join(blocks(listed, "_fs"), "holder").where("_ps > 1 or _fs > 1")
    whole = lambda name: F.coalesce(F.col(name), F.lit(1))
    every = lambda name: F.explode(F.sequence(F.lit(0), whole(name) - 1))
    part = lambda key, name: F.pmod(F.hash(key), whole(name))
    p = properties.join(large, "holder", "left").select("holder", "accommodation_sk", part("accommodation_sk", "_ps").alias("_p"), every("_fs").alias("_f"))
    f = listed.join(large, "holder", "left").select("holder", "feature_sk", part("feature_sk", "_fs").alias("_f"), every("_ps").alias("_p"))
    spread = lambda df: df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism, "holder", "_p", "_f")
    return spread(p).join(spread(f), ["holder", "_p", "_f"]).select("accommodation_sk", "feature_sk")


# Parquet settings for the bridge: an owner's properties repeat for each of its features, and such repeats
# take next to no room if a page holds many of them; a dictionary of the keys would only take time
BRIDGE_FILES = {"parquet.page.size": 8 << 20, "parquet.page.row.count.limit": 10_000_000, "parquet.enable.dictionary": False}


def lookup_key(rows: DataFrame, key: str, versions: DataFrame, version_key: str, sk: str,
               calendar: DataFrame, fallback: bool = True) -> DataFrame:
    """Add surrogate key ``sk`` to ``rows`` as of the end of each row's quarter.

    The version valid at 00:00 of the quarter's last day is chosen; with
    ``fallback`` a quarter no version covers takes the earliest version.  All
    versions of a key share its surrogate key, so then it is enough that the
    key exists: a plain join, whose skewed partitions can be split at run time.
    Rows whose quarter is not in the calendar, or whose key is unknown, get
    NULL.  ``rows`` must be distinct (they are pre-aggregated fact rows), so
    the lookup aggregates them in place.
    """
    # the calendar is bounded by its parameters (144 rows by default), never by data
    cal = F.broadcast(calendar.select("quarter_sk", C.quarter_last_day("quarter_start").alias("_at")))
    probes = rows.join(cal, "quarter_sk", "left")
    if fallback:
        known = versions.where(F.col(version_key).isNotNull()).groupBy(F.col(version_key).alias("_known")).agg(F.max(sk).alias(sk))
        found = probes.join(known, F.col(key) == F.col("_known"), "left")
        return found.select(*rows.columns, F.when(F.col("_at").isNotNull(), F.col(sk)).alias(sk))
    v = versions.select(F.col(version_key).alias(key), "effective_from", "effective_to", sk)
    others = [c for c in rows.columns if c != key]
    found = as_of_lookup(probes, v, key=key, at="_at", valid_from="effective_from", valid_to="effective_to",
                         value=sk, value_name=sk, fallback=False, carry=others, distinct=False)
    return found.select(*rows.columns, F.when(F.col("_at").isNotNull(), F.col(sk)).alias(sk))


def fact_company_quarter(tax: DataFrame, dim_comp: DataFrame, calendar: DataFrame, *, fallback: bool = True,
                         drop_empty: bool = False, latest_load: bool = False) -> DataFrame:
    """Tax measures per company and quarter, summed over all loads.

    A missing year, or one outside 1 to 9999, counts as year 0.  Options: ``drop_empty`` drops quarters that reported no measure at all;
    ``latest_load`` keeps one row per company quarter from its newest load;
    ``fallback=False`` gives no key to quarters no version covers.
    """
    rows = tax.where(F.col("registry_code").isNotNull()).select(
        F.regexp_replace("registry_code", "[^0-9]", "").alias("company_id"),
        "year", "quarter",
        (F.when(F.col("year").between(1, 9999), F.col("year")).otherwise(0) * 10 + F.col("quarter")).cast("int").alias("quarter_sk"),
        "ingested_at", *TAX_MEASURES, *(["reported"] if drop_empty else []),
    )
    if drop_empty:
        rows = rows.where("reported")
    if latest_load:
        rows = newest_per_key(rows, ["company_id", "year", "quarter"], ["ingested_at", *TAX_MEASURES])
    per_key = rows.groupBy("company_id", "quarter_sk").agg(*[F.sum(m).alias(m) for m in TAX_MEASURES])
    keyed = lookup_key(per_key, "company_id", dim_comp, "company_id", "company_sk", calendar, fallback)
    out = keyed.groupBy("company_sk", "quarter_sk").agg(*[F.sum(m).alias(m) for m in TAX_MEASURES])
    return out.select(
        "company_sk", "quarter_sk",
        *[F.col(m).cast("decimal(18,2)").alias(m) for m in TAX_MEASURES[:3]],
        F.col("employees_cnt").cast("bigint").alias("employees_cnt"),
    )


def fact_accommodation_snapshot(housing: DataFrame, dim_comp: DataFrame, dim_acc: DataFrame, calendar: DataFrame,
                                *, latest_load: bool = False) -> DataFrame:
    """Capacities per property, company, reporting quarter and place.

    Every monthly load adds (three loads in a quarter triple the beds);
    ``latest_load`` counts only each property's newest load in the quarter.
    """
    rows = housing.where(F.col("property_bk").isNotNull()).select(
        F.lower(C.business_key("property_bk", "name")).alias("accommodation_bk"),
        C.digits_only("registry_code").alias("company_id"),
        _place("region").alias("region"),
        _place("island").alias("island"),
        F.col("reporting_quarter_sk").alias("quarter_sk"),
        "period_date", "ingested_at", *CAPACITIES,
    )
    if latest_load:
        rows = newest_per_key(rows, ["accommodation_bk", "quarter_sk"],
                              ["period_date", "ingested_at", "beds_total", "rooms_cnt", "caravan_spots", "tent_spots"])
    per_key = rows.groupBy("accommodation_bk", "company_id", "quarter_sk", "region", "island").agg(
        *[F.sum(c).alias(c) for c in CAPACITIES]
    )
    keyed = lookup_key(per_key, "accommodation_bk", dim_acc, "accommodation_bk", "accommodation_sk", calendar)
    keyed = lookup_key(keyed, "company_id", dim_comp, "company_id", "company_sk", calendar)
    keyed = keyed.withColumn("geo_sk", C.surrogate_key(C.business_key("region", "island")))
    out = keyed.groupBy("accommodation_sk", "company_sk", "quarter_sk", "geo_sk").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in CAPACITIES]
    )
    return out


class Warehouse:
    """The warehouse's tables over one folder of source tables, built lazily.

    Each property is a DataFrame defined from the ones before it, so a query
    that needs only a fact and a dimension plans only those.  With
    ``materialize`` every silver and gold table (or the named ones) is
    written once to the warehouse root and read back, so a table read by
    several later steps is computed once and the lineage is cut.
    """

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None,
                 materialize: bool | tuple[str, ...] = False, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.root = root
        self.materialize = materialize
        self.tables = dict(tables or {})

    def _keep(self, df: DataFrame, name: str, sort_by=(), options=None) -> DataFrame:
        wanted = self.materialize if isinstance(self.materialize, bool) else name in self.materialize
        if not wanted:
            return df
        return storage.write_and_read(df, storage.scratch_path(self.spark, name, self.root), sort_by=sort_by, options=options)

    def reuse(self, **tables: DataFrame) -> "Warehouse":
        """Use already built tables for the named properties (for example silver written earlier)."""
        for name, df in tables.items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise AttributeError(f"no warehouse table {name!r}")
            self.__dict__[name] = df
        return self

    def source(self, name: str) -> DataFrame:
        """A source table: one passed in ``tables``, else the one in the source folder."""
        if name in self.tables:
            return self.tables[name]
        return read_source(self.spark, self.source_dir, name)

    @cached_property
    def stg_housing(self) -> DataFrame:
        return self._keep(silver.stg_housing_accommodation(self.source("housing_raw")), "stg_housing_accommodation")

    @cached_property
    def stg_features(self) -> DataFrame:
        return self._keep(silver.stg_housing_features(self.source("housing_raw")), "stg_housing_features")

    @cached_property
    def stg_tax(self) -> DataFrame:
        return self._keep(silver.stg_tax_company_quarter(self.source("tax_raw")), "stg_tax_company_quarter")

    @cached_property
    def stg_tax_reported(self) -> DataFrame:
        return silver.stg_tax_company_quarter(self.source("tax_raw"), with_reported=True)

    @cached_property
    def dim_company(self) -> DataFrame:
        return self._keep(dim_company(self.source("company_history")), "dim_company", ["company_sk"])

    @cached_property
    def dim_accommodation(self) -> DataFrame:
        return self._keep(dim_accommodation(self.source("property_history")), "dim_accommodation",
                          ["accommodation_sk"])

    @cached_property
    def dim_feature(self) -> DataFrame:
        return self._keep(dim_feature(self.stg_features), "dim_feature")

    @cached_property
    def dim_geography(self) -> DataFrame:
        return self._keep(dim_geography(self.stg_housing), "dim_geography")

    @cached_property
    def calendar(self) -> DataFrame:
        return dim_calendar_quarter(self.spark)

    @cached_property
    def bridge(self) -> DataFrame:
        return self._keep(bridge_accommodation_feature(self.dim_accommodation, self.stg_features, self.dim_feature),
                          "bridge_accommodation_feature", options=BRIDGE_FILES)

    @cached_property
    def shared_features(self) -> tuple[DataFrame, DataFrame]:
        return shared_features(self.dim_accommodation, self.stg_features, self.dim_feature)

    @cached_property
    def fact_company(self) -> DataFrame:
        return self._keep(fact_company_quarter(self.stg_tax, self.dim_company, self.calendar),
                          "fact_company_quarter", ["company_sk", "quarter_sk"])

    @cached_property
    def fact_accommodation(self) -> DataFrame:
        return self._keep(fact_accommodation_snapshot(self.stg_housing, self.dim_company, self.dim_accommodation,
                                                      self.calendar),
                          "fact_accommodation_snapshot", ["quarter_sk", "company_sk"])

    @cached_property
    def fact_accommodation_latest(self) -> DataFrame:
        return fact_accommodation_snapshot(self.stg_housing, self.dim_company, self.dim_accommodation, self.calendar,
                                           latest_load=True)

    @cached_property
    def fact_company_latest(self) -> DataFrame:
        return fact_company_quarter(self.stg_tax, self.dim_company, self.calendar, latest_load=True)

    @cached_property
    def bridge_match_name(self) -> DataFrame:
        return bridge_accommodation_feature(self.dim_accommodation, self.stg_features, self.dim_feature, match_name=True)


def calendar_span(*facts: DataFrame) -> DataFrame:
    """One row per quarter from the first to the last one that the facts hold, gaps included.

    Keys outside the years 1 to 9999 don't count; without any other there are no rows.
    """
    keys = None
    for fact in facts:
        keys = fact.select("quarter_sk") if keys is None else keys.unionByName(fact.select("quarter_sk"))
    number = F.floor(F.col("quarter_sk") / 10) * 4 + F.col("quarter_sk") % 10 - 1
    ends = keys.where(F.col("quarter_sk").between(11, 99994)).agg(F.min(number).alias("first"), F.max(number).alias("last"))
    quarters = ends.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("n"))
    year, quarter = F.floor(F.col("n") / 4).cast("int"), (F.col("n") % 4 + 1).cast("int")
    return quarters.select((year * 10 + quarter).alias("quarter_sk"), C.quarter_first_day(year, quarter).cast("timestamp_ntz").alias("quarter_start"))


# ---- jobs: read the sources, build, write the gold table, return it ----

def _gold(spark: SparkSession, df: DataFrame, name: str, root: str | None, sort_by=(), options=None) -> DataFrame:
    return storage.write_and_read(df, storage.scratch_path(spark, f"gold/{name}", root), sort_by=sort_by, options=options)


def dim_company_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _gold(spark, Warehouse(spark, source_dir).dim_company, "dim_company", root, ["company_sk"])


def dim_accommodation_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _gold(spark, Warehouse(spark, source_dir).dim_accommodation, "dim_accommodation", root,
                 ["accommodation_sk"])


def dim_feature_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _gold(spark, Warehouse(spark, source_dir).dim_feature, "dim_feature", root)


def dim_geography_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _gold(spark, Warehouse(spark, source_dir).dim_geography, "dim_geography", root)


def bridge_accommodation_feature_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _gold(spark, Warehouse(spark, source_dir).bridge, "bridge_accommodation_feature", root, options=BRIDGE_FILES)


def bridge_accommodation_feature_match_name_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return bridge_accommodation_feature(w.dim_accommodation, w.stg_features, w.dim_feature, match_name=True)


def fact_company_quarter_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _gold(spark, Warehouse(spark, source_dir).fact_company, "fact_company_quarter", root,
                 ["company_sk", "quarter_sk"])


def fact_accommodation_snapshot_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _gold(spark, Warehouse(spark, source_dir).fact_accommodation, "fact_accommodation_snapshot", root,
                 ["quarter_sk", "company_sk"])


def fact_accommodation_latest_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).fact_accommodation_latest


def dim_calendar_quarter_span_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return _gold(spark, calendar_span(w.fact_company, w.fact_accommodation), "dim_calendar_quarter_span", root, ["quarter_sk"])


def fact_company_quarter_drop_empty_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return fact_company_quarter(w.stg_tax_reported, w.dim_company, w.calendar, drop_empty=True)


def fact_company_quarter_strict_asof_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return fact_company_quarter(w.stg_tax, w.dim_company, w.calendar, fallback=False)


def fact_company_quarter_latest_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return fact_company_quarter(w.stg_tax, w.dim_company, w.calendar, latest_load=True)


# ---- reference SQL (DuckDB, source tables registered as views by name) ----

_WS_SQL = "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _sk_sql(expr: str) -> str:
    return f"('0x' || substr(md5({expr}), 1, 15))::BIGINT"


DIM_COMPANY_SQL = """
SELECT ('0x' || substr(md5(regexp_replace(registry_code, '[^0-9]', '', 'g')), 1, 15))::BIGINT AS company_sk,
       regexp_replace(registry_code, '[^0-9]', '', 'g') AS company_id,
       name, activity, website, email, phone, address, municipality, county,
       valid_from AS effective_from, coalesce(valid_to, TIMESTAMP '9999-12-31 23:59:59') AS effective_to,
       valid_to IS NULL AS is_current
FROM company_history WHERE registry_code IS NOT NULL
"""

DIM_ACCOMMODATION_SQL = """
SELECT ('0x' || substr(md5(lower(property_bk || '|' || coalesce(name, ''))), 1, 15))::BIGINT AS accommodation_sk,
       lower(property_bk || '|' || coalesce(name, '')) AS accommodation_bk,
       lower(property_bk) AS property_bk_norm,
       nullif(trim("type", chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS "type",
       nullif(trim(category, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS category,
       coalesce(stars, 0)::INTEGER AS stars,
       valid_from AS effective_from, coalesce(valid_to, TIMESTAMP '9999-12-31 23:59:59') AS effective_to,
       valid_to IS NULL AS is_current
FROM property_history WHERE property_bk IS NOT NULL
"""


FACT_COMPANY_QUARTER_SQL = """
WITH base AS (
  SELECT ingested_at, raw_json AS j,
         CASE WHEN trim(regexp_replace(json_extract_string(raw_json, '$."Registry code"'), '\\.0$', '')) = ''
              THEN NULL
              ELSE regexp_replace(json_extract_string(raw_json, '$."Registry code"'), '\\.0$', '') END AS code,
         try_cast(regexp_replace(json_extract_string(raw_json, '$."Year"'), '\\.0$', '') AS INTEGER) AS year
  FROM tax_raw
), long AS (
  SELECT ingested_at, code, year, 1 AS quarter,
         coalesce(try_cast(json_extract_string(j, '$."Turnover I qtr"') AS DECIMAL(18,2)), 0) AS turnover_eur,
         coalesce(try_cast(json_extract_string(j, '$."State taxes I qtr"') AS DECIMAL(18,2)), 0) AS state_taxes_eur,
         coalesce(try_cast(json_extract_string(j, '$."Labour taxes and payments I qtr"') AS DECIMAL(18,2)), 0)
           AS labour_taxes_eur,
         coalesce(try_cast(trunc(try_cast(json_extract_string(j, '$."Number of employees I qtr"') AS DECIMAL(38,10)))
           AS INTEGER), 0) AS employees_cnt
  FROM base
  UNION ALL
  SELECT ingested_at, code, year, 2 AS quarter,
         coalesce(try_cast(json_extract_string(j, '$."Turnover II qtr"') AS DECIMAL(18,2)), 0) AS turnover_eur,
         coalesce(try_cast(json_extract_string(j, '$."State taxes II qtr"') AS DECIMAL(18,2)), 0) AS state_taxes_eur,
         coalesce(try_cast(json_extract_string(j, '$."Labour taxes and payments II qtr"') AS DECIMAL(18,2)), 0)
           AS labour_taxes_eur,
         coalesce(try_cast(trunc(try_cast(json_extract_string(j, '$."Number of employees II qtr"') AS DECIMAL(38,10)))
           AS INTEGER), 0) AS employees_cnt
  FROM base
  UNION ALL
  SELECT ingested_at, code, year, 3 AS quarter,
         coalesce(try_cast(json_extract_string(j, '$."Turnover III qtr"') AS DECIMAL(18,2)), 0) AS turnover_eur,
         coalesce(try_cast(json_extract_string(j, '$."State taxes III qtr"') AS DECIMAL(18,2)), 0) AS state_taxes_eur,
         coalesce(try_cast(json_extract_string(j, '$."Labour taxes and payments III qtr"') AS DECIMAL(18,2)), 0)
           AS labour_taxes_eur,
         coalesce(try_cast(trunc(try_cast(json_extract_string(j, '$."Number of employees III qtr"') AS DECIMAL(38,10)))
           AS INTEGER), 0) AS employees_cnt
  FROM base
  UNION ALL
  SELECT ingested_at, code, year, 4 AS quarter,
         coalesce(try_cast(json_extract_string(j, '$."Turnover IV qtr"') AS DECIMAL(18,2)), 0) AS turnover_eur,
         coalesce(try_cast(json_extract_string(j, '$."State taxes IV qtr"') AS DECIMAL(18,2)), 0) AS state_taxes_eur,
         coalesce(try_cast(json_extract_string(j, '$."Labour taxes and payments IV qtr"') AS DECIMAL(18,2)), 0)
           AS labour_taxes_eur,
         coalesce(try_cast(trunc(try_cast(json_extract_string(j, '$."Number of employees IV qtr"') AS DECIMAL(38,10)))
           AS INTEGER), 0) AS employees_cnt
  FROM base
), keyed AS (
  SELECT regexp_replace(code, '[^0-9]', '', 'g') AS company_id, (coalesce(year, 0) * 10 + quarter)::INTEGER AS quarter_sk,
         turnover_eur, state_taxes_eur, labour_taxes_eur, employees_cnt
  FROM long WHERE code IS NOT NULL
), known AS (
  SELECT DISTINCT regexp_replace(registry_code, '[^0-9]', '', 'g') AS company_id
  FROM company_history WHERE registry_code IS NOT NULL
), cal AS (
  SELECT y * 10 + q AS quarter_sk FROM range(2000, 2036) t(y), range(1, 5) s(q)
)
SELECT CASE WHEN known.company_id IS NOT NULL AND cal.quarter_sk IS NOT NULL
            THEN ('0x' || substr(md5(keyed.company_id), 1, 15))::BIGINT END AS company_sk,
       keyed.quarter_sk,
       sum(turnover_eur)::DECIMAL(18,2) AS turnover_eur, sum(state_taxes_eur)::DECIMAL(18,2) AS state_taxes_eur,
       sum(labour_taxes_eur)::DECIMAL(18,2) AS labour_taxes_eur, sum(employees_cnt)::BIGINT AS employees_cnt
FROM keyed LEFT JOIN known ON keyed.company_id = known.company_id
           LEFT JOIN cal ON keyed.quarter_sk = cal.quarter_sk
GROUP BY 1, 2
"""



def _fact_accommodation_sql(latest: bool = False) -> str:
    """DuckDB SQL of the capacity fact (``latest``: newest load per property and quarter only)."""
    text = silver._text_sql
    caps = {"rooms_cnt": "Tubade arv kokku", "beds_total": "Voodikohad", "caravan_spots": "Haagissuvila kohtade arv",
            "tent_spots": "Telkimiskohtade arv"}
    owner = "coalesce(" + ", ".join(text(k) for k in silver.H.REGISTRY_PAYLOAD_KEYS) + ")"
    typed_caps = ", ".join(f"coalesce({silver._int_sql(c)}, 0) AS {c}" for c in caps)
    source = "typed WHERE property_bk IS NOT NULL"
    if latest:
        source = ("(SELECT *, row_number() OVER (PARTITION BY lower(property_bk || '|' || coalesce(name, '')), "
                  "year(rq) * 10 + quarter(rq) ORDER BY period_date DESC, ingested_at DESC, beds_total DESC, "
                  "rooms_cnt DESC, caravan_spots DESC, tent_spots DESC) AS n "
                  "FROM typed WHERE property_bk IS NOT NULL) WHERE n = 1")
    return f"""
WITH base AS (
  SELECT period_date, ingested_at, {owner} AS owner_raw, {text("Turismiobjekti nimi")} AS name,
         {text("Piirkond")} AS region, {text("Saared")} AS island,
         {", ".join(f"{text(k)} AS {c}" for c, k in caps.items())}
  FROM housing_raw
), typed AS (
  SELECT {silver._ident_sql("owner_raw")} AS property_bk, name, region, island, period_date, ingested_at,
         date_trunc('quarter', date_trunc('month', period_date) - INTERVAL 4 MONTH) AS rq, {typed_caps}
  FROM base
), rows AS (
  SELECT lower(property_bk || '|' || coalesce(name, '')) AS bk,
         nullif(regexp_replace(property_bk, '[^0-9]', '', 'g'), '') AS company_id,
         coalesce(nullif(lower(trim(region, {_WS_SQL})), ''), '') AS region,
         coalesce(nullif(lower(trim(island, {_WS_SQL})), ''), '') AS island,
         (year(rq) * 10 + quarter(rq))::INTEGER AS quarter_sk, {", ".join(caps)}
  FROM {source}
), known_acc AS (
  SELECT DISTINCT lower(property_bk || '|' || coalesce(name, '')) AS bk FROM property_history
  WHERE property_bk IS NOT NULL
), known_co AS (
  SELECT DISTINCT regexp_replace(registry_code, '[^0-9]', '', 'g') AS company_id FROM company_history
  WHERE registry_code IS NOT NULL
), cal AS (
  SELECT y * 10 + q AS quarter_sk FROM range(2000, 2036) t(y), range(1, 5) s(q)
)
SELECT CASE WHEN known_acc.bk IS NOT NULL AND cal.quarter_sk IS NOT NULL THEN {_sk_sql("rows.bk")} END
         AS accommodation_sk,
       CASE WHEN known_co.company_id IS NOT NULL AND cal.quarter_sk IS NOT NULL THEN {_sk_sql("rows.company_id")} END
         AS company_sk,
       rows.quarter_sk, {_sk_sql("rows.region || '|' || rows.island")} AS geo_sk,
       {", ".join(f"sum({c})::BIGINT AS {c}" for c in caps)}
FROM rows LEFT JOIN known_acc ON rows.bk = known_acc.bk
          LEFT JOIN known_co ON rows.company_id = known_co.company_id
          LEFT JOIN cal ON rows.quarter_sk = cal.quarter_sk
GROUP BY 1, 2, 3, 4
"""




DIM_GEOGRAPHY_SQL = f"""
WITH h AS ({silver.STG_HOUSING_ACCOMMODATION_SQL}),
p AS (
  SELECT DISTINCT coalesce(nullif(lower(trim(region, {_WS_SQL})), ''), '') AS region,
                  coalesce(nullif(lower(trim(island, {_WS_SQL})), ''), '') AS island
  FROM h
)
SELECT {_sk_sql("region || '|' || island")} AS geo_sk, region, island FROM p
"""

DIM_FEATURE_SQL = f"""
WITH f AS ({silver.STG_HOUSING_FEATURES_SQL})
SELECT {_sk_sql("name")} AS feature_sk, name FROM (SELECT DISTINCT lower(feature_name) AS name FROM f)
"""

BRIDGE_ACCOMMODATION_FEATURE_SQL = f"""
WITH f AS ({silver.STG_HOUSING_FEATURES_SQL}), d AS ({DIM_ACCOMMODATION_SQL}), df AS ({DIM_FEATURE_SQL})
SELECT DISTINCT d.accommodation_sk, df.feature_sk
FROM d JOIN f ON lower(f.property_bk) = d.property_bk_norm
       JOIN df ON lower(f.feature_name) = df.name
WHERE d.is_current
"""


def _company_fact_variant_sql(rows_filter: str = "", strict: bool = False, latest: bool = False) -> str:
    """DuckDB SQL of a company-fact variant, built on the silver tax SQL."""
    t = silver.stg_tax_company_quarter_sql()
    if rows_filter:
        t = f"SELECT * FROM ({silver.stg_tax_company_quarter_sql(reported=True)}) WHERE {rows_filter}"
    pick = ""
    if latest:
        pick = """, picked AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY regexp_replace(registry_code, '[^0-9]', '', 'g'), year,
                   quarter ORDER BY ingested_at DESC, turnover_eur DESC, state_taxes_eur DESC, labour_taxes_eur DESC,
                   employees_cnt DESC) AS n FROM t WHERE registry_code IS NOT NULL) WHERE n = 1
)"""
    source = "picked" if latest else "t"
    if strict:
        key_rule = """EXISTS (SELECT 1 FROM company_history v WHERE v.registry_code IS NOT NULL
                  AND regexp_replace(v.registry_code, '[^0-9]', '', 'g') = keyed.company_id
                  AND v.valid_from <= cal.quarter_end
                  AND (v.valid_to IS NULL OR cal.quarter_end < v.valid_to))"""
    else:
        key_rule = """keyed.company_id IN (SELECT regexp_replace(registry_code, '[^0-9]', '', 'g')
                                FROM company_history WHERE registry_code IS NOT NULL)"""
    return f"""
WITH t AS ({t}){pick},
keyed AS (
  SELECT regexp_replace(registry_code, '[^0-9]', '', 'g') AS company_id,
         (coalesce(year, 0) * 10 + quarter)::INTEGER AS quarter_sk,
         turnover_eur, state_taxes_eur, labour_taxes_eur, employees_cnt
  FROM {source} WHERE registry_code IS NOT NULL
), cal AS (
  SELECT y * 10 + q AS quarter_sk,
         CAST(make_date(y::INTEGER, (3 * q - 2)::INTEGER, 1) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS TIMESTAMP)
           AS quarter_end
  FROM range(2000, 2036) a(y), range(1, 5) b(q)
)
SELECT CASE WHEN cal.quarter_sk IS NOT NULL AND {key_rule}
            THEN {_sk_sql("keyed.company_id")} END AS company_sk,
       keyed.quarter_sk,
       sum(turnover_eur)::DECIMAL(18,2) AS turnover_eur, sum(state_taxes_eur)::DECIMAL(18,2) AS state_taxes_eur,
       sum(labour_taxes_eur)::DECIMAL(18,2) AS labour_taxes_eur, sum(employees_cnt)::BIGINT AS employees_cnt
FROM keyed LEFT JOIN cal ON keyed.quarter_sk = cal.quarter_sk
GROUP BY 1, 2
"""


FACT_COMPANY_QUARTER_STRICT_ASOF_SQL = _company_fact_variant_sql(strict=True)
FACT_COMPANY_QUARTER_LATEST_LOAD_SQL = _company_fact_variant_sql(latest=True)
FACT_COMPANY_QUARTER_DROP_EMPTY_SQL = _company_fact_variant_sql(rows_filter="reported")

FACT_ACCOMMODATION_SNAPSHOT_SQL = _fact_accommodation_sql()
FACT_ACCOMMODATION_LATEST_LOAD_SQL = _fact_accommodation_sql(latest=True)

DIM_CALENDAR_QUARTER_SPAN_SQL = f"""
WITH keys AS (
  SELECT quarter_sk FROM ({FACT_COMPANY_QUARTER_SQL}) UNION ALL SELECT quarter_sk FROM ({FACT_ACCOMMODATION_SNAPSHOT_SQL})
), ends AS (
  SELECT min(quarter_sk // 10 * 4 + quarter_sk % 10 - 1) AS a, max(quarter_sk // 10 * 4 + quarter_sk % 10 - 1) AS b
  FROM keys WHERE quarter_sk BETWEEN 11 AND 99994
)
SELECT (n // 4 * 10 + n % 4 + 1)::INTEGER AS quarter_sk, make_timestamp(n // 4, n % 4 * 3 + 1, 1, 0, 0, 0) AS quarter_start
FROM (SELECT unnest(range(a, b + 1)) AS n FROM ends)
"""
