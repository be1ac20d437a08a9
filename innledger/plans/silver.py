"""Silver models: typed register and tax rows, features and the latest company record.

Each model reads a bronze table, parses every payload once and types the
fields with column expressions, so a model is a single scan and projection
(plus one aggregate where it picks values per key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger import storage
from innledger.functions import columns as C
from innledger.functions.payload import extract_fields
from innledger.operators.relate import last_non_null
from innledger.operators.reshape import explode_tags, unpivot_groups
from innledger.plans import headers as H
from innledger.sources.tables import read_source

HOUSING_COLUMNS = [
    "period_date", "ingested_at", "property_bk", "registry_code", "name", "category", "type", "stars",
    "booking_link", "rooms_cnt", "beds_total", "beds_high_season", "beds_low_season", "caravan_spots",
    "tent_spots", "seasonal_flag_raw", "season_period", "opening_hours_type", "opening_times", "address",
    "region", "island", "company_name", "company_website", "company_email", "company_phone",
    "company_address", "facebook", "instagram", "tiktok", "observed_month", "reference_month",
    "reporting_quarter_start", "reporting_quarter_sk",
]


def stg_housing_accommodation(housing_raw: DataFrame, lag_months: int = 4) -> DataFrame:
    """One typed row per bronze register row that names a property or an owner.

    ``property_bk`` is the owner's registry code as text (from any of the
    registry header spellings), ``registry_code`` its digits.  Capacities
    default to 0, stars stay NULL when not an integer.  The reporting
    quarter aligns the monthly register with the lagging tax quarters.
    """
    fields = {f"_owner{i}": k for i, k in enumerate(H.REGISTRY_PAYLOAD_KEYS)}
    fields.update({n: k for n, k in H.HOUSING_TEXT_FIELDS.items()})
    fields.update({n: k for n, k in H.HOUSING_CAPACITY_FIELDS.items()})
    fields["stars"] = "Tärnid"
    p = extract_fields(housing_raw, fields, keep=["period_date", "ingested_at"])
    owner = C.normalize_identifier(F.coalesce(*[F.col(f"_owner{i}") for i in range(len(H.REGISTRY_PAYLOAD_KEYS))]))
    text = {name: F.col(name) for name in H.HOUSING_TEXT_FIELDS}
    caps = {name: C.lenient_int(name, default=0) for name in H.HOUSING_CAPACITY_FIELDS}
    observed = C.month_start("period_date")
    reporting = C.reporting_quarter("period_date", lag_months)
    typed = p.select(
        "period_date",
        "ingested_at",
        owner.alias("property_bk"),
        *[text[n].alias(n) for n in ("name", "category", "type")],
        C.lenient_int("stars").alias("stars"),
        text["booking_link"].alias("booking_link"),
        *[caps[n].alias(n) for n in H.HOUSING_CAPACITY_FIELDS],
        *[text[n].alias(n) for n in H.HOUSING_TEXT_FIELDS if n not in ("name", "category", "type", "booking_link")],
        observed.alias("observed_month"),
        F.add_months(observed, -1).alias("reference_month"),
        reporting.alias("reporting_quarter_start"),
        C.quarter_key(reporting).alias("reporting_quarter_sk"),
    )
    typed = typed.withColumn("registry_code", C.digits_only("property_bk"))
    return typed.where(F.col("name").isNotNull() | F.col("property_bk").isNotNull()).select(*HOUSING_COLUMNS)


def stg_housing_features(housing_raw: DataFrame) -> DataFrame:
    """Distinct (owner code, property name, feature) rows from amenity and theme lists.

    Only the canonical registry header is read here, and both the code and
    the name must be present.
    """
    p = extract_fields(housing_raw, {"_code": H.REGISTRY_HEADER, "_name": H.NAME_HEADER,
                                     "_amenities": H.AMENITIES_HEADER, "_themes": H.THEMES_HEADER})
    rows = p.select(
        C.normalize_identifier("_code").alias("property_bk"),
        F.col("_name").alias("accommodation_name"),
        "_amenities",
        "_themes",
    ).where(F.col("property_bk").isNotNull() & F.col("accommodation_name").isNotNull())
    tags = explode_tags(rows, ["property_bk", "accommodation_name"], ["_amenities", "_themes"], "feature_name")
    return tags.distinct()


TAX_COLUMNS = [
    "registry_code", "year", "quarter", "quarter_start", "turnover_eur", "state_taxes_eur",
    "labour_taxes_eur", "employees_cnt", "company_name", "activity", "county", "municipality", "ingested_at",
]


_MEASURE_KEYS = {
    "turnover_eur": "Turnover {} qtr",
    "state_taxes_eur": "State taxes {} qtr",
    "labour_taxes_eur": "Labour taxes and payments {} qtr",
    "employees_cnt": "Number of employees {} qtr",
}


def stg_tax_company_quarter(tax_raw: DataFrame, keep: tuple[str, ...] = (), with_reported: bool = False) -> DataFrame:
    """Four typed rows (quarters 1-4) per bronze tax row.

    Missing or non-numeric measures count as 0 and negatives stay; money is
    rounded half-up to cents and staff counts are truncated.  The county
    cell ``County ( Municipality )`` is split in two.  ``keep`` carries extra
    bronze columns through; ``with_reported`` adds a flag telling whether any
    of the quarter's four measures was reported as a number.
    """
    fields = {"_code": "Registry code", "_year": "Year", "company_name": "Name", "activity": "Activity",
              "_county": "County"}
    for n, numeral in enumerate(H.QUARTER_NUMERALS, start=1):
        for name, pattern in _MEASURE_KEYS.items():
            fields[f"_{name}_{n}"] = pattern.format(numeral)
    p = extract_fields(tax_raw, fields, keep=["ingested_at", *keep])
    county, municipality = C.split_parenthetical("_county")
    carried = ["registry_code", "year", "company_name", "activity", "county", "municipality", "ingested_at", *keep]
    base = p.select(
        C.normalize_identifier("_code").alias("registry_code"),
        C.lenient_int("_year").alias("year"),
        "company_name",
        "activity",
        county.alias("county"),
        municipality.alias("municipality"),
        "ingested_at",
        *keep,
        *[f for f in fields if f.startswith("_") and f[1:].split("_")[0] in
          ("turnover", "state", "labour", "employees")],
    )
    groups = []
    for n in range(1, 5):
        measures = {}
        for name in _MEASURE_KEYS:
            raw = F.col(f"_{name}_{n}")
            measures[name] = C.truncated_int(raw) if name == "employees_cnt" else C.lenient_decimal(raw)
        if with_reported:
            nums = [F.col(f"_{name}_{n}").try_cast("double") for name in _MEASURE_KEYS]
            measures["reported"] = F.greatest(*[x.isNotNull() & ~F.isnan(x) for x in nums])
        groups.append((n, measures))
    long = unpivot_groups(base, carried, groups, "quarter")
    long = long.withColumn("quarter_start", C.quarter_first_day("year", "quarter"))
    extra = list(keep) + (["reported"] if with_reported else [])
    return long.select(*TAX_COLUMNS, *extra)


TRACKED_COMPANY = ["name", "activity", "website", "email", "phone", "address", "municipality", "county"]


def stg_company_latest(tax_rows: DataFrame, housing_rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One record per taxpayer: newest tax attributes, contacts from the register.

    Each column is chosen on its own: among the key's rows with a value, the
    newest by load time, then by tax quarter (or register month), then the
    greatest value.  Contacts unknown to the register are ''.  ``by`` adds
    grouping columns present in both inputs (for one record per period).
    """
    t = tax_rows.where(F.col("registry_code").isNotNull()).select(
        *by, "registry_code", "ingested_at", "year", "quarter",
        F.col("company_name").alias("name"), "activity", "municipality", "county",
    )
    tax_side = last_non_null(t, [*by, "registry_code"], ["name", "activity", "municipality", "county"],
                             ["ingested_at", "year", "quarter"])
    h = housing_rows.where(F.col("property_bk").isNotNull()).select(
        *by, F.col("property_bk").alias("registry_code"), "ingested_at", "period_date",
        F.col("company_website").alias("website"), F.col("company_email").alias("email"),
        F.col("company_phone").alias("phone"), F.col("company_address").alias("address"),
    )
    contacts = last_non_null(h, [*by, "registry_code"], ["website", "email", "phone", "address"],
                             ["ingested_at", "period_date"])
    j = tax_side.join(contacts, [*by, "registry_code"], "left")
    return j.select(
        *by, "registry_code", "name", "activity",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("website", "email", "phone", "address")],
        "municipality", "county",
    )


# ---- jobs: read the sources, build, write the silver table, return it ----

def _write(spark: SparkSession, df: DataFrame, name: str, root: str | None, **kw) -> DataFrame:
    return storage.write_and_read(df, storage.scratch_path(spark, f"silver/{name}", root), **kw)


def stg_housing_accommodation_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    df = stg_housing_accommodation(read_source(spark, source_dir, "housing_raw"))
    return _write(spark, df, "stg_housing_accommodation", root)


def stg_housing_features_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    df = stg_housing_features(read_source(spark, source_dir, "housing_raw"))
    return _write(spark, df, "stg_housing_features", root)


def stg_tax_company_quarter_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    df = stg_tax_company_quarter(read_source(spark, source_dir, "tax_raw"))
    return _write(spark, df, "stg_tax_company_quarter", root)


def stg_company_latest_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    tax = stg_tax_company_quarter(read_source(spark, source_dir, "tax_raw"))
    housing = stg_housing_accommodation(read_source(spark, source_dir, "housing_raw"))
    return _write(spark, stg_company_latest(tax, housing), "stg_company_latest", root, sort_by=["registry_code"])


# ---- reference SQL (DuckDB, source tables registered as views by name) ----

def _text_sql(key: str, doc: str = "raw_json") -> str:
    """Field text in DuckDB: NULL for missing, null, bare NaN and ''; numbers as spelled."""
    p = f"""'$."{key}"'"""
    return (f"CASE WHEN json_extract_string({doc}, {p}) = '' OR (json_type({doc}, {p}) = 'DOUBLE' "
            f"AND json_extract_string({doc}, {p}) = 'NaN') THEN NULL ELSE json_extract_string({doc}, {p}) END")


def _ident_sql(expr: str) -> str:
    stripped = f"regexp_replace({expr}, '\\.0$', '')"
    return f"CASE WHEN trim({stripped}) = '' THEN NULL ELSE {stripped} END"


def _int_sql(expr: str) -> str:
    return f"try_cast(regexp_replace({expr}, '\\.0$', '') AS INTEGER)"


HOUSING_TEXT_FIELDS_SQL = dict(H.HOUSING_TEXT_FIELDS)
_OWNER_SQL = "coalesce(" + ", ".join(_text_sql(k) for k in H.REGISTRY_PAYLOAD_KEYS) + ")"
_RQ_SQL = "date_trunc('quarter', date_trunc('month', period_date) - INTERVAL 4 MONTH)::DATE"

STG_HOUSING_ACCOMMODATION_SQL = f"""
SELECT period_date, ingested_at, property_bk,
       nullif(regexp_replace(property_bk, '[^0-9]', '', 'g'), '') AS registry_code,
       name, category, "type", stars, booking_link, rooms_cnt, beds_total, beds_high_season, beds_low_season,
       caravan_spots, tent_spots, seasonal_flag_raw, season_period, opening_hours_type, opening_times, address,
       region, island, company_name, company_website, company_email, company_phone, company_address,
       facebook, instagram, tiktok,
       date_trunc('month', period_date)::DATE AS observed_month,
       (date_trunc('month', period_date) - INTERVAL 1 MONTH)::DATE AS reference_month,
       {_RQ_SQL} AS reporting_quarter_start,
       (year({_RQ_SQL}) * 10 + quarter({_RQ_SQL}))::INTEGER AS reporting_quarter_sk
FROM (
  SELECT period_date, ingested_at, {_ident_sql(_OWNER_SQL)} AS property_bk,
         {", ".join(f'{_text_sql(k)} AS "{n}"' for n, k in HOUSING_TEXT_FIELDS_SQL.items())},
         {_int_sql(_text_sql("Tärnid"))} AS stars,
         {", ".join(f"coalesce({_int_sql(_text_sql(k))}, 0) AS {n}" for n, k in H.HOUSING_CAPACITY_FIELDS.items())}
  FROM housing_raw
) WHERE name IS NOT NULL OR property_bk IS NOT NULL
"""


def _tax_quarter_sql(n: int, numeral: str, keep: str, reported: bool = False) -> str:
    money = {"turnover_eur": f"Turnover {numeral} qtr", "state_taxes_eur": f"State taxes {numeral} qtr",
             "labour_taxes_eur": f"Labour taxes and payments {numeral} qtr"}
    if reported:
        texts = [_text_sql(k, "j") for k in (*money.values(), f"Number of employees {numeral} qtr")]
        flag = " OR ".join(f"coalesce(NOT isnan(try_cast({t} AS DOUBLE)), false)" for t in texts)
        keep = f"{keep}, ({flag}) AS reported"
    cols = ", ".join(f"coalesce(try_cast({_text_sql(k, 'j')} AS DECIMAL(18,2)), 0) AS {c}" for c, k in money.items())
    staff = (f"coalesce(try_cast(trunc(try_cast({_text_sql(f'Number of employees {numeral} qtr', 'j')} "
             f"AS DECIMAL(38,10))) AS INTEGER), 0) AS employees_cnt")
    return (f"SELECT registry_code, year, {n} AS quarter, "
            f"CASE WHEN year BETWEEN 1 AND 9999 THEN make_date(year, {3 * n - 2}, 1) END AS quarter_start, "
            f"{cols}, {staff}, company_name, activity, county, municipality, ingested_at{keep} FROM base")


def stg_tax_company_quarter_sql(keep: tuple[str, ...] = (), reported: bool = False) -> str:
    """DuckDB SQL of :func:`stg_tax_company_quarter`, carrying extra bronze columns ``keep``."""
    extra = "".join(f", {c}" for c in keep)
    quarters = " UNION ALL ".join(_tax_quarter_sql(n, r, extra, reported)
                                  for n, r in enumerate(H.QUARTER_NUMERALS, start=1))
    return f"""
WITH raw AS (
  SELECT ingested_at{extra}, raw_json AS j, {_text_sql("County", "raw_json")} AS c FROM tax_raw
), base AS (
  SELECT ingested_at{extra}, j,
         {_ident_sql(_text_sql("Registry code", "j"))} AS registry_code,
         {_int_sql(_text_sql("Year", "j"))} AS year,
         {_text_sql("Name", "j")} AS company_name, {_text_sql("Activity", "j")} AS activity,
         nullif(trim(split_part(c, '(', 1)), '') AS county,
         CASE WHEN regexp_matches(c, '\\([^()]*\\)')
              THEN nullif(trim(regexp_extract(c, '.*\\(([^()]*)\\)', 1)), '')
              ELSE nullif(trim(split_part(c, '(', 1)), '') END AS municipality
  FROM raw
)
{quarters}
"""


STG_TAX_COMPANY_QUARTER_SQL = stg_tax_company_quarter_sql()

STG_COMPANY_LATEST_SQL = f"""
WITH t AS ({STG_TAX_COMPANY_QUARTER_SQL}), h AS ({STG_HOUSING_ACCOMMODATION_SQL}),
tax_side AS (
  SELECT registry_code,
         {", ".join(f"arg_max({c}, ({'ingested_at, year IS NOT NULL, year, quarter, ' + c})) FILTER (WHERE {c} IS NOT NULL) AS {a}"
                    for c, a in (("company_name", "name"), ("activity", "activity"), ("municipality", "municipality"),
                                 ("county", "county")))}
  FROM t WHERE registry_code IS NOT NULL GROUP BY registry_code
), contacts AS (
  SELECT property_bk AS registry_code,
         {", ".join(f"arg_max({c}, (ingested_at, period_date, {c})) FILTER (WHERE {c} IS NOT NULL) AS {a}"
                    for c, a in (("company_website", "website"), ("company_email", "email"),
                                 ("company_phone", "phone"), ("company_address", "address")))}
  FROM h WHERE property_bk IS NOT NULL GROUP BY property_bk
)
SELECT tax_side.registry_code, name, activity, coalesce(website, '') AS website, coalesce(email, '') AS email,
       coalesce(phone, '') AS phone, coalesce(address, '') AS address, municipality, county
FROM tax_side LEFT JOIN contacts ON tax_side.registry_code = contacts.registry_code
"""

STG_HOUSING_FEATURES_SQL = f"""
WITH rows AS (
  SELECT {_ident_sql(_text_sql(H.REGISTRY_HEADER))} AS property_bk, {_text_sql(H.NAME_HEADER)} AS accommodation_name,
         {_text_sql(H.AMENITIES_HEADER)} AS a, {_text_sql(H.THEMES_HEADER)} AS t
  FROM housing_raw
), pieces AS (
  SELECT property_bk, accommodation_name, unnest(regexp_split_to_array(a, '[,;\\r\\n]')) AS p FROM rows
  WHERE property_bk IS NOT NULL AND accommodation_name IS NOT NULL AND a IS NOT NULL
  UNION ALL
  SELECT property_bk, accommodation_name, unnest(regexp_split_to_array(t, '[,;\\r\\n]')) FROM rows
  WHERE property_bk IS NOT NULL AND accommodation_name IS NOT NULL AND t IS NOT NULL
)
SELECT DISTINCT property_bk, accommodation_name, regexp_replace(p, '^ +| +$', '', 'g') AS feature_name
FROM pieces WHERE regexp_replace(p, '^ +| +$', '', 'g') <> ''
"""
