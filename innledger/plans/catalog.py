"""The gold tables under their names in a catalog, with a profile of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from innledger import storage
from innledger.plans.gold import Warehouse
from innledger.plans.publish import CONTACTS, GOLD_TABLES, GOLD_TABLES_SQL, create_namespace, point_view, write_gold

PROFILE = "column_profile"
# columns whose values a profile must not show
PRIVATE = {("dim_company", c) for c in CONTACTS}


def profile(table: DataFrame, name: str) -> list[DataFrame]:
    """One single-row DataFrame for each column of ``table``: its rows, NULLs, distinct values and extremes.

    A column is first counted value by value, so only its distinct values are
    shuffled, and a value that fills most rows is one row from each task.
    """
    def text(value: Column, field) -> Column:
        if (name, field.name) in PRIVATE:
            return F.lit(None).cast("string")
        plain = value.cast("string")
        return F.substring(plain, 1, 19) if isinstance(field.dataType, TimestampNTZType) else plain

    parts = []
    for field in table.schema.fields:
        values = table.groupBy(F.col(field.name).alias("value")).agg(F.count("*").alias("n"))
        parts.append(values.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            text(F.min("value"), field).alias("min_value"), text(F.max("value"), field).alias("max_value"),
        ).select(F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"),
                 F.lit(field.dataType.simpleString()).alias("data_type"), "*"))
    return parts


def gold_catalog(spark: SparkSession, w: Warehouse, namespace: str = "gold", root: str | None = None) -> DataFrame:
    """Register every gold table and the profile of their columns in ``namespace``; return the profile.

    A rerun writes new versions and then points the names at them.
    """
    paths = write_gold(spark, w, GOLD_TABLES, root)
    columns = [part for name, path in paths.items() for part in profile(spark.read.parquet(path), name)]
    versions = storage.VersionedTable(spark, storage.table_path(spark, f"published/{PROFILE}", root))
    paths[PROFILE] = versions.write_version(reduce(DataFrame.unionByName, columns).coalesce(1))
    create_namespace(spark, namespace, storage.table_path(spark, f"catalog/{namespace}", root))
    for name, path in paths.items():
        point_view(spark, namespace, name, path)
    return spark.read.parquet(paths[PROFILE])


def gold_catalog_job(spark: SparkSession, source_dir: str, namespace: str = "gold", root: str | None = None) -> DataFrame:
    w = Warehouse(spark, source_dir, root, materialize=("stg_housing_accommodation", "stg_housing_features"))
    return gold_catalog(spark, w, namespace, root)


# ---- reference SQL (DuckDB, source tables registered as views by name) ----

_VERSION_SQL = ", effective_from timestamp_ntz, effective_to timestamp_ntz, is_current boolean"
_COLUMNS = {
    "dim_company": "company_sk bigint, company_id string, name string, activity string, website string, email string, "
                   "phone string, address string, municipality string, county string" + _VERSION_SQL,
    "dim_accommodation": "accommodation_sk bigint, accommodation_bk string, property_bk_norm string, type string, "
                         "category string, stars int" + _VERSION_SQL,
    "dim_feature": "feature_sk bigint, name string",
    "dim_geography": "geo_sk bigint, region string, island string",
    "dim_calendar_quarter": "quarter_sk int, quarter_start timestamp_ntz",
    "bridge_accommodation_feature": "accommodation_sk bigint, feature_sk bigint",
    "fact_company_quarter": "company_sk bigint, quarter_sk int, turnover_eur decimal(18,2), state_taxes_eur decimal(18,2), "
                            "labour_taxes_eur decimal(18,2), employees_cnt bigint",
    "fact_accommodation_snapshot": "accommodation_sk bigint, company_sk bigint, quarter_sk int, geo_sk bigint, rooms_cnt bigint, "
                                   "beds_total bigint, caravan_spots bigint, tent_spots bigint",
}


def _profile_sql(table: str, column: str, data_type: str) -> str:
    least, greatest = [f"strftime({f}, '%Y-%m-%d %H:%M:%S')" if data_type == "timestamp_ntz" else f"{f}::VARCHAR"
                       for f in (f'min("{column}")', f'max("{column}")')]
    if (table, column) in PRIVATE:
        least = greatest = "NULL"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count, "
            f'count(*) - count("{column}") AS null_count, count(DISTINCT "{column}") AS distinct_count, '
            f"{least} AS min_value, {greatest} AS max_value FROM t_{table}")


GOLD_CATALOG_SQL = ("WITH " + ", ".join(f"t_{name} AS MATERIALIZED ({GOLD_TABLES_SQL[name]})" for name in _COLUMNS) + "\n"
                    + "\nUNION ALL\n".join(_profile_sql(table, *column.split(" ")) for table, columns in _COLUMNS.items()
                                           for column in columns.split(", ")))
