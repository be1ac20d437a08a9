"""Publication of gold to its audiences.

* the limited audience reads a masked copy of the company dimension
  (e-mail, phone and address masked), rebuilt on every run;
* the full audience reads pass-through views of the history-tracked
  dimensions and the facts;
* every audience gets a namespace of its own holding the gold tables it may
  read, each stored in the audience's own location, so that the platform can
  control access by folder.

Every run writes new versions and then points the views at them, so a query
that reads a view meanwhile is not disturbed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innledger import storage
from innledger.functions.masks import mask_address, mask_email, mask_phone
from innledger.operators.quality import CheckFailed
from innledger.plans.gold import (BRIDGE_ACCOMMODATION_FEATURE_SQL, BRIDGE_FILES, DIM_ACCOMMODATION_SQL, DIM_COMPANY_SQL,
                                  DIM_FEATURE_SQL, DIM_GEOGRAPHY_SQL, FACT_ACCOMMODATION_SNAPSHOT_SQL,
                                  FACT_COMPANY_QUARTER_SQL, Warehouse)

MASKS = {"email": mask_email, "phone": mask_phone, "address": mask_address}
CONTACTS = ("email", "phone", "address")
GOLD_TABLES = ("dim_company", "dim_accommodation", "dim_feature", "dim_geography", "dim_calendar_quarter",
               "bridge_accommodation_feature", "fact_company_quarter", "fact_accommodation_snapshot")
FULL_VIEWS = ("dim_company", "dim_accommodation", "fact_company_quarter", "fact_accommodation_snapshot")
# the tables each audience may read; the limited audience gets the masked company table
AUDIENCES = {
    "full": GOLD_TABLES,
    "bi": GOLD_TABLES,
    "limited": tuple(t for t in GOLD_TABLES if t != "dim_accommodation"),
}
MASKED = {("limited", "dim_company")}
FILE_OPTIONS = {"bridge_accommodation_feature": BRIDGE_FILES}


def mask_company(dim_company: DataFrame) -> DataFrame:
    """Same rows and columns, with e-mail, phone and address masked."""
    return dim_company.withColumns({c: f(c) for c, f in MASKS.items()})


def _gold_table(w: Warehouse, name: str) -> DataFrame:
    return {
        "dim_company": lambda: w.dim_company,
        "dim_accommodation": lambda: w.dim_accommodation,
        "dim_feature": lambda: w.dim_feature,
        "dim_geography": lambda: w.dim_geography,
        "dim_calendar_quarter": lambda: w.calendar,
        "bridge_accommodation_feature": lambda: w.bridge,
        "fact_company_quarter": lambda: w.fact_company,
        "fact_accommodation_snapshot": lambda: w.fact_accommodation,
    }[name]()


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def point_view(spark: SparkSession, namespace: str, name: str, path: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS SELECT * FROM parquet.`{path}`")


def leak_check(published: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Per contact column: originals with a value, and published values still equal to them.

    Rows are paired on company key and validity start; identical duplicates
    pair in any order.
    """
    untouched = [c for c in dim_company.columns if c not in CONTACTS]
    key = ["company_sk", "effective_from"]
    order = [c for c in untouched if c not in key]

    def numbered(df: DataFrame, masked_cols) -> DataFrame:
        w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_first() for c in order],
                                             *[m.asc_nulls_first() for m in masked_cols])
        return df.withColumn("_rn", F.row_number().over(w))

    pub = numbered(published.select(*key, *order, *[F.col(c).alias(f"pub_{c}") for c in CONTACTS]),
                   [F.col(f"pub_{c}") for c in CONTACTS])
    orig = numbered(dim_company.select(*key, *order, *CONTACTS), [MASKS[c](c) for c in CONTACTS])
    pairs = orig.join(pub.select(*key, "_rn", *[f"pub_{c}" for c in CONTACTS]), [*key, "_rn"])
    aggs = []
    for c in CONTACTS:
        has = F.col(c).isNotNull() & (F.col(c) != "")
        aggs += [F.count_if(has).alias(f"{c}_checked"), F.count_if(has & (F.col(f"pub_{c}") == F.col(c))).alias(
            f"{c}_leaked")]
    counts = pairs.agg(*aggs)
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_checked").cast("bigint").alias("checked"),
                 F.col(f"{c}_leaked").cast("bigint").alias("leaked")) for c in CONTACTS])))


def publish_masked_company(spark: SparkSession, dim_company: DataFrame, root: str | None = None) -> DataFrame:
    """Rebuild the masked company table, then point its view at it.

    A copy that shows an e-mail address is rejected: it never becomes the
    table's latest version, and the view stays as it was.
    """
    def check(published: DataFrame) -> None:
        leaks = {r["column_name"]: r["leaked"] for r in leak_check(published, dim_company).collect()}
        if leaks["email"]:
            raise CheckFailed(f"{leaks['email']} e-mail values published unmasked")

    versions = storage.VersionedTable(spark, storage.table_path(spark, "published/limited/dim_company", root))
    path = versions.write_version(mask_company(dim_company), check, sort_by=["company_sk"])
    create_namespace(spark, "limited", storage.table_path(spark, "published/limited", root))
    point_view(spark, "limited", "dim_company_limited", path)
    return spark.read.parquet(path)


def _write_versions(spark: SparkSession, tables: dict[tuple[str, str], DataFrame], root: str | None) -> dict[tuple[str, str], str]:
    """Write a new version of each table, given by folder and name, several at a time; where each one lies."""
    def write(place: tuple[str, str]) -> str:
        versions = storage.VersionedTable(spark, storage.table_path(spark, "published/" + "/".join(place), root))
        return versions.write_version(tables[place], options=FILE_OPTIONS.get(place[1]))

    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(zip(tables, pool.map(write, tables)))


def write_gold(spark: SparkSession, w: Warehouse, names, root: str | None, folder: str = "gold") -> dict[str, str]:
    """Write a new version of the named gold tables; where each one lies."""
    paths = _write_versions(spark, {(folder, name): _gold_table(w, name) for name in names}, root)
    return {name: path for (_, name), path in paths.items()}


def _counts(spark: SparkSession, tables: list[tuple[dict, DataFrame]]) -> DataFrame:
    """One row per table: its labels and row count, computed in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "row_count") for labels, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_full_views(spark: SparkSession, w: Warehouse, root: str | None = None) -> DataFrame:
    """Pass-through views of both SCD2 dimensions and both facts; their row counts."""
    paths = write_gold(spark, w, FULL_VIEWS, root)
    create_namespace(spark, "published", storage.table_path(spark, "published/catalog", root))
    for name, path in paths.items():
        point_view(spark, "published", name, path)
    return _counts(spark, [({"view_name": n}, spark.table(f"`published`.`{n}`")) for n in FULL_VIEWS])


def publish_for_audience(spark: SparkSession, w: Warehouse, root: str | None = None) -> DataFrame:
    """Write the gold tables an audience may read to its own location, with views in its namespace; their row counts.

    The full audience reads every table as it is, so gold is built into its
    location and copied from there for the others.  The bridge's pairs are
    made anew each time: its files are so short that few tasks would read them.
    """
    paths = write_gold(spark, w, GOLD_TABLES, root, "audience_full")
    masked = publish_masked_company(spark, spark.read.parquet(paths["dim_company"]), root)
    gold = {t: spark.read.parquet(path) for t, path in paths.items()} | {"bridge_accommodation_feature": w.bridge}
    copies = {(f"audience_{a}", t): masked if (a, t) in MASKED else gold[t]
              for a, tables in AUDIENCES.items() if a != "full" for t in tables}
    delivered = {("audience_full", t): path for t, path in paths.items()} | _write_versions(spark, copies, root)
    for audience in AUDIENCES:
        create_namespace(spark, f"audience_{audience}", storage.table_path(spark, f"published/audience_{audience}", root))
    for (namespace, table), path in delivered.items():
        point_view(spark, namespace, table, path)
    return _counts(spark, [({"audience": a, "table_name": t, "masked": (a, t) in MASKED}, spark.read.parquet(delivered[f"audience_{a}", t]))
                           for a, tables in AUDIENCES.items() for t in tables])


def contact_preview(table: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` versions (by company and start) that have any contact value."""
    has = F.lit(False)
    for c in CONTACTS:
        has = has | (F.col(c).isNotNull() & (F.col(c) != ""))
    return (table.where(has).select("company_id", "effective_from", *CONTACTS)
            .orderBy("company_id", "effective_from", *[F.col(c).asc_nulls_first() for c in CONTACTS]).limit(n))


# ---- jobs over a folder of source tables ----

def publish_masked_company_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return publish_masked_company(spark, Warehouse(spark, source_dir).dim_company, root)


def publish_full_views_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return publish_full_views(spark, Warehouse(spark, source_dir, root, materialize=("stg_housing_accommodation",)),
                              root)


def publish_for_audience_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    w = Warehouse(spark, source_dir, root, materialize=("stg_housing_accommodation", "stg_housing_features",
                                                      "stg_tax_company_quarter"))
    return publish_for_audience(spark, w, root)


def contact_preview_job(spark: SparkSession, source_dir: str, n: int = 5, audience: str = "full") -> DataFrame:
    dim = Warehouse(spark, source_dir).dim_company
    return contact_preview(mask_company(dim) if audience == "limited" else dim, n)


def masking_leak_check_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    dim = Warehouse(spark, source_dir).dim_company
    published = publish_masked_company(spark, dim, root)
    return leak_check(published, dim)


# ---- reference SQL (DuckDB, source tables registered as views by name) ----

def _masks_sql(email: str, phone: str, address: str) -> tuple[str, str, str]:
    e = (f"CASE WHEN {email} IS NULL OR {email} = '' THEN {email} "
         f"WHEN regexp_matches({email}, '(?s)^.[\\s\\S]*@') "
         f"THEN regexp_replace({email}, '(?s)^(.).*(@[^@]*)$', '\\1***\\2') ELSE '***' END")
    p = f"CASE WHEN {phone} IS NULL OR {phone} = '' THEN {phone} ELSE regexp_replace({phone}, '[0-9]', '*', 'g') END"
    a = (f"CASE WHEN {address} IS NULL OR {address} = '' THEN {address} "
         f"ELSE substr({address}, 1, 3) || repeat('*', greatest(length({address}) - 3, 0)) END")
    return e, p, a


_MASKED_EMAIL_SQL, _MASKED_PHONE_SQL, _MASKED_ADDRESS_SQL = _masks_sql("email", "phone", "address")

PUBLISH_MASKED_COMPANY_SQL = f"""
WITH d AS ({DIM_COMPANY_SQL})
SELECT company_sk, company_id, name, activity, website, {_MASKED_EMAIL_SQL} AS email, {_MASKED_PHONE_SQL} AS phone,
       {_MASKED_ADDRESS_SQL} AS address, municipality, county, effective_from, effective_to, is_current
FROM d
"""

MASKING_LEAK_CHECK_SQL = f"""
WITH d AS ({DIM_COMPANY_SQL}),
m AS (SELECT email, phone, address, {_MASKED_EMAIL_SQL} AS m_email, {_MASKED_PHONE_SQL} AS m_phone,
             {_MASKED_ADDRESS_SQL} AS m_address FROM d)
SELECT 'email' AS column_name, count(*) FILTER (WHERE email <> '')::BIGINT AS checked,
       count(*) FILTER (WHERE email <> '' AND m_email = email)::BIGINT AS leaked FROM m
UNION ALL
SELECT 'phone', count(*) FILTER (WHERE phone <> '')::BIGINT,
       count(*) FILTER (WHERE phone <> '' AND m_phone = phone)::BIGINT FROM m
UNION ALL
SELECT 'address', count(*) FILTER (WHERE address <> '')::BIGINT,
       count(*) FILTER (WHERE address <> '' AND m_address = address)::BIGINT FROM m
"""

CONTACT_PREVIEW_SQL = f"""
WITH d AS ({DIM_COMPANY_SQL})
SELECT company_id, effective_from, email, phone, address FROM d
WHERE coalesce(email, '') <> '' OR coalesce(phone, '') <> '' OR coalesce(address, '') <> ''
ORDER BY company_id, effective_from, email NULLS FIRST, phone NULLS FIRST, address NULLS FIRST
LIMIT 5
"""

GOLD_TABLES_SQL = {
    "dim_company": DIM_COMPANY_SQL,
    "dim_accommodation": DIM_ACCOMMODATION_SQL,
    "dim_feature": DIM_FEATURE_SQL,
    "dim_geography": DIM_GEOGRAPHY_SQL,
    "dim_calendar_quarter": ("SELECT (y * 10 + q)::INTEGER AS quarter_sk, make_timestamp(y, q * 3 - 2, 1, 0, 0, 0) AS quarter_start "
                             "FROM range(2000, 2036) a(y), range(1, 5) b(q)"),
    "bridge_accommodation_feature": BRIDGE_ACCOMMODATION_FEATURE_SQL,
    "fact_company_quarter": FACT_COMPANY_QUARTER_SQL,
    "fact_accommodation_snapshot": FACT_ACCOMMODATION_SNAPSHOT_SQL,
}

PUBLISH_FULL_VIEWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS view_name, count(*)::BIGINT AS row_count FROM ({GOLD_TABLES_SQL[name]})" for name in FULL_VIEWS)

PUBLISH_FOR_AUDIENCE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{audience}' AS audience, '{name}' AS table_name, {str((audience, name) in MASKED).lower()} AS masked, "
    f"count(*)::BIGINT AS row_count FROM ({GOLD_TABLES_SQL[name]})"
    for audience, tables in AUDIENCES.items() for name in tables)
