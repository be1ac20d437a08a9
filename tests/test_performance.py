"""Analyses of capacity and turnover: hand-worked cases, and reference SQL over the test tables."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from innledger.plans import coverage, gold, performance, properties
from tests.test_reference_sql import TABLES

CASES = {
    "capacity_coverage": (coverage.CAPACITY_COVERAGE_SQL, coverage.capacity_coverage_job),
    "property_identity": (properties.PROPERTY_IDENTITY_SQL, properties.property_identity_job),
    "supply_changes_by_region": (properties.SUPPLY_CHANGES_BY_REGION_SQL, properties.supply_changes_by_region_job),
    "dim_calendar_quarter_span": (gold.DIM_CALENDAR_QUARTER_SPAN_SQL, gold.dim_calendar_quarter_span_job),
    "capacity_turnover_relation": (performance.CAPACITY_TURNOVER_RELATION_SQL, performance.capacity_turnover_relation_job),
    "accommodation_growth_by_county": (performance.ACCOMMODATION_GROWTH_BY_COUNTY_SQL, performance.accommodation_growth_by_county_job),
    "fill_unreported_turnover": (performance.FILL_UNREPORTED_TURNOVER_SQL, performance.fill_unreported_turnover_job),
    "company_benchmark": (performance.COMPANY_BENCHMARK_SQL, performance.company_benchmark_job),
}


def rounded(rows):
    return sorted((tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_analysis_matches_reference_sql(spark, data_dir, name, folder):
    source = os.path.join(data_dir, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    sql, job = CASES[name]
    assert rounded(job(spark, source).collect()) == rounded(con.execute(sql).fetchall())


def month(n):
    return dt.date(2025, n, 1)


@pytest.fixture(scope="module")
def register(spark):
    """A made-up register: Inn becomes Lodge and Cellar, then Grand Lodge."""
    rows = [("1", "Inn", "Main st 1", 1, "North ", 10), ("1", "INN", "Main  st 1", 2, "North", 10), ("1", "Lodge", "main ST 1", 3, "north", 12),
            ("1", "Grand Lodge", "Main st 1", 4, "South", 20),
            ("1", "Attic", "Main st 1", 1, "north", 1), ("1", "Cellar", "Main st 1", 3, "north", 2),  # a load lies between them
            ("2", "Barn", "Main st 1", 5, None, 5), ("1", "Shed", "Side st", 5, "north", 3), ("1", "Tent", "", 5, "north", 4), (None, "Lost", "Main st 1", 2, "north", 9)]
    return spark.createDataFrame(
        [(o, n, a, month(m), r, b, dt.datetime(2025, m, 5), None, None, None, None, None) for o, n, a, m, r, b in rows + rows[:3]],
        "property_bk string, name string, address string, period_date date, region string, beds_total int, ingested_at timestamp_ntz, "
        "category string, type string, stars int, booking_link string, island string")


def test_renamed_properties_keep_their_identity(register):
    got = {r["bk_lower"]: (r["identity_bk"], r["first_period"].month, r["last_period"].month) for r in properties.property_identity(register).collect()}
    lodge = ("1|cellar", 1, 4)
    assert got == {"1|inn": lodge, "1|lodge": lodge, "1|grand lodge": lodge, "1|cellar": lodge, "1|attic": ("1|attic", 1, 1), "2|barn": ("2|barn", 5, 5), "1|shed": ("1|shed", 5, 5), "1|tent": ("1|tent", 5, 5)}
    assert properties.property_identity(register.limit(0)).count() == 0


def test_supply_opens_and_closes(register):
    got = {(r["region"], r["period_date"].month): tuple(r)[2:] for r in properties.supply_changes_by_region(
        register, properties.property_identity(register)).collect()}
    assert len(got) == 3 * 4  # north, south and none, in all loads but the first
    assert got["north", 2] == (0, 0, 1, 0, 0, 1) and got["north", 5] == (2, 2, 0, 7, 7, 0)
    assert got["south", 4] == (1, 0, 0, 20, 0, 0) and got["south", 5] == (0, 0, 1, 0, 0, 20) and got["", 5] == (1, 1, 0, 5, 5, 0)


@pytest.fixture(scope="module")
def facts(spark):
    capacity = [(11, 1, 20241, 1, 10), (12, 1, 20241, 2, 30), (21, 2, 20241, 1, 10), (31, 3, 20241, 1, 0), (41, 4, 20241, 1, 20), (11, 1, 20251, 1, 10),
                (None, None, 20241, 1, 7)]
    company = [(1, 20241, 400), (2, 20241, 100), (3, 20241, 50), (4, 20241, 0), (1, 20251, 600), (2, 20251, 0), (4, 20251, 9), (5, 20241, 7), (None, 20241, 3)]
    return (spark.createDataFrame(capacity, "accommodation_sk long, company_sk long, quarter_sk int, geo_sk long, beds_total long"),
            spark.createDataFrame([(c, q, Decimal(t)) for c, q, t in company], "company_sk long, quarter_sk int, turnover_eur decimal(18,2)"))


def test_relation_of_beds_and_turnover(facts):
    got = {r["quarter_sk"]: tuple(r)[1:] for r in performance.capacity_turnover_relation(performance.observations(*facts)).collect()}
    # two companies in 2024: 40 beds and 400, 10 beds and 100; one in 2025, which shows no relation
    assert got[20241] == (2, 10.0, pytest.approx(1.0), pytest.approx(1.0)) and got[20251] == (1, 60.0, None, None)


def test_growth_counts_companies_that_reported_both_years(spark, facts):
    dim = spark.createDataFrame([(1, "1", "A", True), (1, "1", "A", True), (1, "1", None, True), (1, "1", "old", False), (2, "2", "A", True), (4, "4", "A", True)],
                                "company_sk long, company_id string, county string, is_current boolean")
    got = sorted(map(tuple, performance.accommodation_growth_by_county(*facts, dim).collect()), key=repr)
    assert got == [("A", 20251, 1, Decimal("600.00"), Decimal("400.00"), 1.5), (None, 20251, 1, Decimal("600.00"), Decimal("400.00"), 1.5)]
    filled = {(r["company_sk"], r["quarter_sk"]): (r["expected_turnover_eur"], r["estimated"]) for r in performance.fill_unreported_turnover(*facts).collect()}
    assert filled == {(1, 20241): (400.0, False), (2, 20241): (100.0, False), (3, 20241): (50.0, False), (4, 20241): (0.0, False),
                      (1, 20251): (600.0, False), (2, 20251): (150.0, True), (4, 20251): (9.0, False)}


def test_characteristics_share_the_beds_that_have_them(spark, facts):
    observed = performance.observations(*facts)
    dim = spark.createDataFrame([(11, "Hotel", True), (11, "Hotel", True), (12, "", True), (21, "Hotel", True), (12, "Hostel", False)],
                                "accommodation_sk long, type string, is_current boolean")
    places = spark.createDataFrame([(1, "north", ""), (2, "", "isle")], "geo_sk long, region string, island string")
    bridge = spark.createDataFrame([(12, 5), (11, 5), (11, 6)], "accommodation_sk long, feature_sk long")
    features = spark.createDataFrame([(5, "sauna"), (6, "pool")], "feature_sk long, name string")
    shares = performance.characteristic_shares(facts[0], observed, dim, places, bridge, features)
    got = {tuple(r)[:4]: r["share"] for r in shares.collect()}
    assert got == {(1, 20241, "type", "Hotel"): 0.25, (1, 20241, "region", "north"): 0.25, (1, 20241, "feature", "sauna"): 1.0, (1, 20241, "feature", "pool"): 0.25,
                   (1, 20241, "quarter", "20241"): 1.0, (2, 20241, "type", "Hotel"): 1.0, (2, 20241, "region", "north"): 1.0, (2, 20241, "quarter", "20241"): 1.0,
                   (1, 20251, "type", "Hotel"): 1.0, (1, 20251, "region", "north"): 1.0, (1, 20251, "feature", "sauna"): 1.0, (1, 20251, "feature", "pool"): 1.0,
                   (1, 20251, "quarter", "20251"): 1.0}
    # one characteristic on one of two rows: the slope ln(60 / 10) of a line through both is halved by the penalty's weight
    two = observed.where("company_sk = 1")
    one = shares.where("company_sk = 1 and quarter_sk = 20251 and kind = 'quarter'")
    effect = performance.attractive_characteristics(one, two).first()
    assert tuple(effect)[:2] == ("quarter", "20251") and effect["effect"] == pytest.approx(math.log(6) * 0.5 / 1.5) and effect["companies"] == 1
