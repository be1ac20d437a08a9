import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from innledger.operators.clean import alias_headers, clamp_non_negative, dedupe_rows, normalize_headers, null_tokens
from innledger.operators.history import replay_history, scd2_merge
from innledger.operators.relate import allocate_by_weight, as_of_lookup, last_non_null
from innledger.operators.reshape import date_spine, explode_tags, unpivot_groups

D = dt.datetime


def test_headers_normalise_and_alias(spark):
    names = ("REG NR\u00a0", "Ettevõtte registrikood", "Name ")
    df = spark.createDataFrame([("1", None, "x")], StructType([StructField(n, StringType()) for n in names]))
    out = alias_headers(normalize_headers(df), ["reg nr"], "Ettevõtte registrikood")
    assert out.columns == ["Ettevõtte registrikood", "Name"]
    assert out.first()[0] == "1"


def test_null_tokens_then_clamp(spark):
    df = spark.createDataFrame([("-3", "NA"), ("12.0", "N/A"), ("x", "NaNa OÜ"), (None, None)], "b string, n string")
    out = clamp_non_negative(null_tokens(df, ["b", "n"], ["NA", "N/A", "NaN"]), ["b", "missing"])
    assert [tuple(r) for r in out.collect()] == [("0", None), ("12.0", None), ("x", "NaNa OÜ"), ("0", None)]


def test_dedupe_keeps_least_extra_column(spark):
    df = spark.createDataFrame([("a", "f2"), ("a", "f1"), ("b", "f3")], "v string, f string")
    assert sorted(tuple(r) for r in dedupe_rows(df, ["v"], keep_min=["f"]).collect()) == [("a", "f1"), ("b", "f3")]


def test_unpivot_keeps_empty_groups(spark):
    df = spark.createDataFrame([("k", None, 5)], "k string, q1 int, q2 int")
    out = unpivot_groups(df, ["k"], [(1, {"m": F.col("q1")}), (2, {"m": F.col("q2")})], "quarter")
    assert [tuple(r) for r in out.orderBy("quarter").collect()] == [("k", 1, None), ("k", 2, 5)]


def test_explode_tags(spark):
    df = spark.createDataFrame([("p", "WiFi; saun,,", "wifi")], "p string, a string, t string")
    out = explode_tags(df, ["p"], ["a", "t"], "f").distinct()
    assert sorted(r["f"] for r in out.collect()) == ["WiFi", "saun", "wifi"]


def test_date_spine(spark):
    assert date_spine(spark, "2000-01-01", "2035-12-31").count() == 144
    assert date_spine(spark, "2001-01-01", "2000-01-01").count() == 1


def test_last_non_null_skips_nulls(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 2, None)], "k string, t int, v string")
    assert last_non_null(df, ["k"], ["v"], ["t"]).first()["v"] == "a"


def test_as_of_with_fallback(spark):
    versions = spark.createDataFrame([("c", D(2024, 1, 1), D(2024, 4, 1), "first"),
                                      ("c", D(2024, 4, 1), D(2024, 7, 1), "second")],
                                     "k string, vf timestamp_ntz, vt timestamp_ntz, v string")
    probes = spark.createDataFrame([("c", D(2024, 3, 31)), ("c", D(2024, 4, 1)), ("c", D(2023, 12, 31)),
                                    ("c", D(2024, 9, 30)), ("u", D(2024, 1, 1))], "k string, at timestamp_ntz")
    out = as_of_lookup(probes, versions, key="k", at="at", valid_from="vf", valid_to="vt", value="v",
                       matched_name="m")
    got = {(r["k"], r["at"]): (r["value"], r["m"]) for r in out.collect()}
    assert got[("c", D(2024, 3, 31))] == ("first", True)
    assert got[("c", D(2024, 4, 1))] == ("second", True)
    assert got[("c", D(2023, 12, 31))] == ("first", False)
    assert got[("c", D(2024, 9, 30))] == ("first", False)
    assert got[("u", D(2024, 1, 1))] == (None, False)
    strict = as_of_lookup(probes, versions, key="k", at="at", valid_from="vf", valid_to="vt", value="v",
                          fallback=False)
    assert {(r["k"], r["at"]): r["value"] for r in strict.collect()}[("c", D(2024, 9, 30))] is None


HIST = "scd_id string, k string, a string, valid_from timestamp_ntz, valid_to timestamp_ntz"


def _merge(spark, hist, rows, t):
    src = spark.createDataFrame(rows, "k string, a string")
    return scd2_merge(hist, src, key="k", tracked=["a"], run_time=t)


def test_scd2_transitions_new_changed_missing_back(spark):
    hist = spark.createDataFrame([], HIST)
    h1 = _merge(spark, hist, [("c", "x")], D(2024, 1, 1))
    h2 = _merge(spark, h1, [("c", "y")], D(2024, 2, 1))
    h3 = _merge(spark, h2, [], D(2024, 3, 1))
    h4 = _merge(spark, h3, [("c", "y")], D(2024, 4, 1))
    rows = sorted((r["a"], r["valid_from"], r["valid_to"]) for r in h4.collect())
    assert rows == [("x", D(2024, 1, 1), D(2024, 2, 1)), ("y", D(2024, 2, 1), D(2024, 3, 1)),
                    ("y", D(2024, 4, 1), None)]
    again = _merge(spark, h4, [("c", "y")], D(2024, 5, 1))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in h4.collect())


def test_scd2_null_to_value_is_a_change(spark):
    hist = spark.createDataFrame([("1", "c", None, D(2024, 1, 1), None), ("2", "d", None, D(2024, 1, 1), None)], HIST)
    out = _merge(spark, hist, [("c", "x"), ("d", None)], D(2024, 2, 1))
    assert out.where("k = 'c'").count() == 2
    assert out.where("k = 'd'").count() == 1


def _brute_force_replay(snapshots):
    """Run the merge rule step by step in plain Python."""
    versions, open_v = [], {}
    for step, (t, rows) in enumerate(snapshots, start=1):
        for k in list(open_v):
            if k not in rows or rows[k] != open_v[k][1]:
                v = open_v.pop(k)
                versions.append((k, v[1], v[0], t))
        for k, val in rows.items():
            if k not in open_v:
                open_v[k] = (t, val)
    versions += [(k, v[1], v[0], None) for k, v in open_v.items()]
    return sorted(versions, key=lambda x: (x[0], x[2]))


def test_replay_equals_step_by_step_merge(spark):
    rnd = random.Random(7)
    snaps = []
    for i in range(8):
        t = D(2024, 1 + i, 1)
        rows = {k: rnd.choice(["a", "b", None]) for k in "pqrstu" if rnd.random() < 0.7}
        snaps.append((t, rows))
    data = [(i, k, v) for i, (_, rows) in enumerate(snaps, start=1) for k, v in rows.items()]
    df = spark.createDataFrame(data, "step int, k string, a string")
    steps = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(snaps, start=1)], "step int, run_time timestamp_ntz")
    out = replay_history(df, steps, match_key="k", tracked=["a"], carry=[])
    got = sorted(((r["k"], r["a"], r["valid_from"], r["valid_to"]) for r in out.collect()), key=lambda x: (x[0], x[2]))
    assert got == _brute_force_replay(snaps)


def test_allocation_conserves_totals(spark):
    df = spark.createDataFrame([("c", 1, 10, 1000.0), ("c", 1, 30, 1000.0), ("z", 1, 0, 50.0)],
                               "c string, q int, beds int, t double")
    out = {(r["c"], r["beds"]): r["share"] for r in
           allocate_by_weight(df, ["c", "q"], "beds", {"share": "t"}).collect()}
    assert out[("c", 10)] == 250.0 and out[("c", 30)] == 750.0
    assert out[("z", 0)] is None
