"""What becomes of landed lines, registered capacity and the gold tables; all rows are made up for the tests."""

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from innledger.functions.columns import surrogate_key
from innledger.plans import catalog, coverage, gold, publish
from innledger.storage import list_dirs, scratch_path
from innledger.streaming import misread

OPEN = "9999-12-31 23:59:59"


def landed(spark, columns, key, rows):
    """Lines with the given cells; all others are NULL."""
    schema = "source_file string, line_no long, " + ", ".join(f"{c} string" for c in columns)
    cells = [("f", n, *[{key: "10", "tax_year": "2024", **r}.get(c) for c in columns]) for n, r in rows]
    return spark.createDataFrame(cells, schema)


def test_misread_cells_are_reported_once_across_restarts(spark):
    housing, tax, found, checkpoint = [scratch_path(spark, f"test/misread_{n}") for n in ("housing", "tax", "found", "checkpoint")]
    columns = ["registry_code", "reg_nr_old", *misread.CAPACITIES]
    cells = [{"beds_total": v} for v in ("-3", "-0", "-0.0", "12.0", "12.5", "-12.5", "NaN", "", " 7", "-", None, "1\n")]
    cells += [{"registry_code": " ", "reg_nr_old": "NA"}, {"registry_code": None, "reg_nr_old": "11"}]
    landed(spark, columns, "registry_code", enumerate(cells)).write.parquet(housing)
    years = [{"tax_year": "n/a"}, {"tax_year": "2024.0", "turnover_q1": "-5.25"}, {"employees_q4": "few"}, {"registry_code": "\t"}]
    landed(spark, ["registry_code", "tax_year", *misread.FIGURES], "registry_code", enumerate(years)).write.parquet(tax)

    def rows():
        out = misread.flag_misread_lines(spark, housing, tax, found, checkpoint)
        return sorted((r["feed"], r["line_no"], r["column_name"], r["problem"], r["value"]) for r in out.collect())

    bad, below, keyless = "unreadable number", "negative capacity", "missing key"
    expected = [("housing", 0, "beds_total", below, "-3"), ("housing", 4, "beds_total", bad, "12.5"), ("housing", 5, "beds_total", below, "-12.5"),
                ("housing", 8, "beds_total", bad, " 7"), ("housing", 9, "beds_total", bad, "-"), ("housing", 11, "beds_total", bad, "1\n"),
                ("housing", 12, "registry_code", keyless, " "), ("tax", 0, "tax_year", keyless, "n/a"), ("tax", 2, "employees_q4", bad, "few"),
                ("tax", 3, "registry_code", keyless, "\t")]
    assert rows() == expected
    assert rows() == expected
    landed(spark, columns, "registry_code", [(99, {"tent_places": "x"})]).write.mode("append").parquet(housing)
    assert rows() == sorted([*expected, ("housing", 99, "tent_places", bad, "x")])


def test_every_property_ends_in_the_first_outcome_that_holds(spark):
    def load(code, name, beds, day=1, month=6):
        return code, code, name, beds, 20241, dt.date(2024, month, 1), dt.datetime(2024, month, day)

    housing = spark.createDataFrame(
        [load("1", "Inn", 99, month=5), load("1", "Inn", 10), load("1", "Inn", 10), load("1", "INN", 8), load(None, "Inn", 5), load("9", "Inn", 20),
         load("1", "Gone", 1), load("2", "Inn", 30), load("3", "Inn", 26)],
        "property_bk string, registry_code string, name string, beds_total int, reporting_quarter_sk int, period_date date, ingested_at timestamp_ntz")
    companies = spark.createDataFrame([("1",), ("2",), ("3",)], "company_id string").withColumn("company_sk", surrogate_key("company_id"))
    known = spark.createDataFrame([("1|inn", True), ("1|gone", False), ("2|inn", True), ("3|inn", True)], "bk string, is_current boolean")
    figures = companies.where("company_id <> '2'").select("company_sk", F.lit(20241).alias("quarter_sk"),
                                                          F.when(F.col("company_id") == "1", 7).otherwise(0).cast("decimal(18,2)").alias("turnover_eur"))
    args = (companies, known.withColumn("accommodation_sk", surrogate_key("bk")), figures, gold.dim_calendar_quarter(spark))
    out = {r["outcome"]: tuple(r)[2:] for r in coverage.capacity_coverage(housing, *args).collect()}
    assert out == {"counted": (1, 10, 10 / 92), "no owner code": (1, 5, 5 / 92), "unknown owner": (1, 20, 20 / 92), "unknown property": (1, 1, 1 / 92),
                   "no tax figures": (1, 30, 30 / 92), "no turnover": (1, 26, 26 / 92)}
    assert coverage.capacity_coverage(housing.where("false"), *args).count() == 0
    assert coverage.capacity_coverage(housing.withColumn("beds_total", F.lit(0)), *args).where("beds_share IS NOT NULL").count() == 0


def test_profile_counts_values_and_hides_contacts(spark):
    table = spark.createDataFrame([("b", Decimal("9.50"), True, dt.datetime(2024, 1, 2, 3, 4, 5, 600)), ("B", Decimal("10"), None, None), ("", None, None, None), ("b", None, None, None)],
                                  "email string, paid decimal(18,2), flag boolean, at timestamp_ntz")
    rows = lambda t, name: [tuple(part.first())[1:] for part in catalog.profile(t, name)]
    moment = "2024-01-02 03:04:05"
    assert rows(table, "other") == [("email", "string", 4, 0, 3, "", "b"), ("paid", "decimal(18,2)", 4, 2, 2, "9.50", "10.00"),
                                    ("flag", "boolean", 4, 3, 1, "true", "true"), ("at", "timestamp_ntz", 4, 3, 1, moment, moment)]
    assert rows(table, "dim_company")[0] == ("email", "string", 4, 0, 3, None, None)
    assert rows(table.where("false"), "other")[1] == ("paid", "decimal(18,2)", 0, 0, 0, None, None)


def test_gold_tables_are_found_by_name_and_replaced(spark, small):
    names = f"gold_{uuid.uuid4().hex}"
    everyone = gold.Warehouse(spark, small).dim_company
    for companies in (everyone, everyone.limit(0)):
        out = catalog.gold_catalog(spark, gold.Warehouse(spark, small).reuse(dim_company=companies), names)
        assert {r["table_name"] for r in out.select("table_name").distinct().collect()} == set(catalog.GOLD_TABLES)
        assert spark.table(f"{names}.dim_company").count() == companies.count()
        counted = spark.table(f"{names}.column_profile").where("table_name = 'dim_company' AND column_name = 'name'").first()
        assert counted["row_count"] == companies.count()


def test_every_audience_has_the_whole_bridge_in_its_own_location_and_no_other_copy_is_kept(spark, small):
    root = scratch_path(spark, "test/publish")
    w = gold.Warehouse(spark, small)
    publish.publish_for_audience(spark, w, root)
    expected = sorted(map(tuple, w.bridge.collect()))
    assert expected
    for audience in publish.AUDIENCES:
        bridge = spark.table(f"audience_{audience}.bridge_accommodation_feature")
        assert sorted(map(tuple, bridge.collect())) == expected
        assert all(f"{root}/published/audience_{audience}/" in f for f in bridge.inputFiles())
    assert "gold" not in list_dirs(spark, f"{root}/published")
