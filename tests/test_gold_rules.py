"""Hand-made inputs with results worked out from the rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from innledger.plans import gold, metrics
from innledger.storage import scratch_path, write_table


def test_bridge_keeps_one_row_per_owner_and_feature(spark):
    # made-up owner with three properties that all list the same feature
    dim = spark.createDataFrame([(i, f"1|p{i}", "1", True) for i in range(3)],
                                "accommodation_sk long, accommodation_bk string, property_bk_norm string, is_current boolean")
    features = spark.createDataFrame([("1", f"P{i}", "Sauna") for i in range(3)],
                                     "property_bk string, accommodation_name string, feature_name string")
    names = spark.createDataFrame([("sauna", 9)], "name string, feature_sk long")
    by_owner = gold.bridge_accommodation_feature(dim, features, names).collect()
    assert sorted(map(tuple, by_owner)) == [(0, 9), (1, 9), (2, 9)]
    by_name = gold.bridge_accommodation_feature(dim, features.where("accommodation_name = 'P1'"), names, match_name=True)
    assert [tuple(r) for r in by_name.collect()] == [(1, 9)]


@pytest.fixture
def chain(spark):
    """A made-up owner of seven properties with five features, and one property that two owner codes claim."""
    rows = [(i, f"1|p{i}", "1", True) for i in range(7)] + [(8, "2|3|x", "2", True), (8, "2|3|x", "2|3", True), (9, "1|old", "1", False)]
    dim = spark.createDataFrame(rows, "accommodation_sk long, accommodation_bk string, property_bk_norm string, is_current boolean")
    features = spark.createDataFrame([("1", "P0", f"F{i}") for i in range(5)] + [("2", "3|x", "F0"), ("2|3", "x", "F0"), ("2|3", "x", "F1")],
                                     "property_bk string, accommodation_name string, feature_name string")
    return dim, features, spark.createDataFrame([(f"f{i}", i) for i in range(5)], "name string, feature_sk long")


def test_bridge_in_blocks_holds_every_pair_once(chain):
    expected = [(p, f) for p in range(7) for f in range(5)] + [(8, 0), (8, 1)]
    bridge = gold.bridge_accommodation_feature(*chain, block=2)
    assert sorted(map(tuple, bridge.collect())) == expected
    # the pairs are written where the join makes them
    plan = bridge._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert plan[0].startswith("Project") and plan[1].lstrip("+- ").startswith("Join")


def test_bridge_of_one_owner_is_made_by_several_tasks(spark):
    # a made-up owner with 60 properties and 50 features
    dim = spark.range(60).selectExpr("id AS accommodation_sk", "concat('1|p', id) AS accommodation_bk", "'1' AS property_bk_norm", "true AS is_current")
    names = spark.range(50).selectExpr("concat('f', id) AS name", "id AS feature_sk")
    features = names.selectExpr("'1' AS property_bk", "'P0' AS accommodation_name", "name AS feature_name")
    tasks = gold.bridge_accommodation_feature(dim, features, names, block=10).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 3000
    assert len(tasks) > 1 and max(r["count"] for r in tasks) < 1500


def test_bridge_files_hardly_grow_with_the_pairs(spark):
    # made-up keys: 1,000 properties that each have the same 500 features
    keys = lambda n, name: spark.range(n).select(F.xxhash64("id").alias(name))
    pairs = keys(500, "feature_sk").coalesce(1).crossJoin(F.broadcast(keys(1000, "accommodation_sk")))
    path = scratch_path(spark, "test/bridge")
    write_table(pairs, path, options=gold.BRIDGE_FILES)
    sizes = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).agg(F.sum("length")).first()[0]
    assert sizes < 100_000  # 500,000 pairs
    assert spark.read.parquet(path).distinct().count() == 500_000


def test_turnover_by_feature_counts_a_property_under_each_feature(spark, chain):
    capacity = spark.createDataFrame([(0, 5, 20241, 10), (1, 5, 20241, 30), (8, 5, 20241, 10), (9, 5, 20241, 99)],
                                     "accommodation_sk long, company_sk long, quarter_sk int, beds_total long")
    company = spark.createDataFrame([(5, 20241, 100, 1)], "company_sk long, quarter_sk int, turnover_eur long, employees_cnt long")
    properties, listed = gold.shared_features(*chain)
    assert listed.count() == 7  # not a row for each property and feature
    got = {r["feature"]: (r["beds_total"], r["turnover_per_bed"]) for r in
           metrics.turnover_per_bed_by_feature(capacity, company, properties, listed, chain[2]).collect()}
    assert got == {"f0": (50, 6.0), "f1": (50, 6.0), "f2": (40, 5.0), "f3": (40, 5.0), "f4": (40, 5.0)}


def test_key_lookup_falls_back_only_when_asked(spark):
    rows = spark.createDataFrame([("a", 20241, 5), ("b", 20241, 6), (None, 20241, 7)], "k string, quarter_sk int, n int")
    versions = spark.createDataFrame([("a", dt.datetime(2025, 1, 1), None, 11)],
                                     "id string, effective_from timestamp, effective_to timestamp, sk long")
    calendar = spark.createDataFrame([(20241, dt.date(2024, 1, 1))], "quarter_sk int, quarter_start date")
    for fallback, expected in ((True, 11), (False, None)):
        got = gold.lookup_key(rows, "k", versions, "id", "sk", calendar, fallback).collect()
        assert {r["n"]: r["sk"] for r in got} == {5: expected, 6: None, 7: None}
