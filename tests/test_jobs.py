import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from innledger import storage
from innledger.operators.quality import CheckFailed
from innledger.plans import audits, gold, lake, loads, metrics, publish, snapshots
from innledger.sources.tables import read_source
from innledger.streaming import mirror


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_housing_load_is_idempotent_and_gated(spark, small):
    extract = read_source(spark, small, "housing_extract")
    period = storage.max_value(extract, "period_date")
    bronze = storage.scratch_path(spark, "test/bronze")
    first = rows_of(loads.load_housing_month(spark, extract, bronze, period))
    again = rows_of(loads.load_housing_month(spark, extract, bronze, period))
    assert first == again and len(first) > 0
    assert len({r[4] for r in first}) == len(first)
    try:
        loads.load_housing_month(spark, extract.limit(0), bronze, period)
        raise AssertionError("an empty period must fail the gate")
    except CheckFailed:
        pass
    table = read_source(spark, small, "housing_raw")
    assert table.count() > 0
    assert spark.read.parquet(bronze).where(F.col("period_date") == period).count() == 0


def test_backfill_keeps_other_periods(spark, small):
    start = read_source(spark, small, "housing_raw")
    extract = read_source(spark, small, "housing_extract")
    landed = {r[0] for r in extract.select("period_date").distinct().collect()}
    bronze = storage.scratch_path(spark, "test/backfill")
    out = loads.backfill_housing(spark, extract, bronze, start=start)
    kept = out.where(~F.col("period_date").isin(list(landed)))
    assert rows_of(kept) == rows_of(start.where(~F.col("period_date").isin(list(landed))))
    first = rows_of(out)
    assert rows_of(loads.backfill_housing(spark, extract, bronze)) == first


def test_mirror_appends_new_hashes_once(spark, small):
    bronze = read_source(spark, small, "tax_raw")
    period = storage.max_value(bronze, "period_quarter")
    lake_path = storage.scratch_path(spark, "test/lake")
    lake.ensure_lake(spark, lake_path, seed=read_source(spark, small, "tax_lake"))
    first = lake.mirror_quarter(spark, bronze, lake_path, period)
    assert first.count() > 0
    assert lake.mirror_quarter(spark, bronze, lake_path, period).count() == 0


def test_streaming_mirror_survives_restart(spark, small):
    base = storage.scratch_path(spark, "test/stream")
    bronze_path, lake_path, checkpoint = f"{base}/bronze", f"{base}/lake", f"{base}/ck"
    tax = read_source(spark, small, "tax_raw")
    periods = sorted(r[0] for r in tax.select("period_quarter").distinct().collect())
    half = periods[: len(periods) // 2]
    tax.where(F.col("period_quarter").isin(half)).write.partitionBy("period_quarter").parquet(bronze_path)
    mirror.run_mirror(spark, bronze_path, lake_path, checkpoint, bytes_per_batch=20_000)
    tax.where(~F.col("period_quarter").isin(half)).write.mode("append").partitionBy("period_quarter").parquet(
        bronze_path)
    mirror.run_mirror(spark, bronze_path, lake_path, checkpoint, bytes_per_batch=20_000)
    mirror.run_mirror(spark, bronze_path, lake_path, checkpoint, bytes_per_batch=20_000)
    out = lake.read_lake(spark, lake_path)
    hashes = [r[0] for r in out.select("record_hash").collect()]
    assert len(hashes) == len(set(hashes))
    assert set(hashes) == {r[0] for r in tax.select("record_hash").distinct().collect()}


def test_mirror_reports_only_rows_it_appended(spark, small):
    folder = storage.scratch_path(spark, "test/mirror-source")
    tax = read_source(spark, small, "tax_raw")
    tax.write.parquet(f"{folder}/tax_raw.parquet")
    # made-up initial lake: one quarter's rows, once as they are and once without their hash
    held = tax.where(F.col("period_quarter") == tax.agg(F.min("period_quarter")).first()[0])
    held.unionByName(held.withColumn("record_hash", F.lit(None).cast("string"))).write.parquet(f"{folder}/tax_lake.parquet")
    got = [r[0] for r in mirror.incremental_mirror_job(spark, folder).select("record_hash").collect()]
    known = {r[0] for r in held.select("record_hash").collect()}
    assert sorted(got) == sorted({r[0] for r in tax.select("record_hash").collect()} - known - {None})


def test_fact_preserves_beds_and_allocation_conserves_turnover(spark, small):
    w = gold.Warehouse(spark, small)
    stg_beds = w.stg_housing.where("property_bk IS NOT NULL").agg(F.sum("beds_total")).first()[0]
    fact_beds = w.fact_accommodation.agg(F.sum("beds_total")).first()[0]
    assert stg_beds == fact_beds
    tax_total = w.stg_tax.where("registry_code IS NOT NULL").agg(F.sum("turnover_eur")).first()[0]
    assert w.fact_company.agg(F.sum("turnover_eur")).first()[0] == tax_total
    alloc = metrics.allocate_turnover_by_beds(w.fact_accommodation, w.fact_company)
    per = alloc.groupBy("company_sk", "quarter_sk").agg(F.sum("turnover_share").alias("s"),
                                                       F.sum("beds_total").alias("b"))
    joined = per.join(w.fact_company, ["company_sk", "quarter_sk"]).where("b > 0").collect()
    assert joined and all(abs(r["s"] - float(r["turnover_eur"])) < 1e-6 * max(1.0, abs(float(r["turnover_eur"])))
                          for r in joined)


def test_replayed_histories_never_overlap(spark, small):
    hist = snapshots.replay_company_history(read_source(spark, small, "tax_raw"), read_source(spark, small, "housing_raw"))
    rows = hist.collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r["registry_code"], []).append((r["valid_from"], r["valid_to"]))
    for versions in by_key.values():
        versions.sort()
        assert sum(1 for v in versions if v[1] is None) <= 1
        for (a_from, a_to), (b_from, _) in zip(versions, versions[1:]):
            assert a_to is not None and a_to <= b_from
    assert len({r["scd_id"] for r in rows}) == len(rows)


def test_company_snapshot_rerun_changes_nothing(spark, small):
    history = read_source(spark, small, "company_history")
    from innledger.plans import silver
    current = silver.stg_company_latest(silver.stg_tax_company_quarter(read_source(spark, small, "tax_raw")),
                                        silver.stg_housing_accommodation(read_source(spark, small, "housing_raw")))
    once = snapshots.company_snapshot(history, current, dt.datetime(2026, 1, 1))
    path = storage.scratch_path(spark, "test/hist")
    once.write.parquet(path)
    twice = snapshots.company_snapshot(spark.read.parquet(path), current, dt.datetime(2026, 2, 1))
    assert rows_of(twice) == rows_of(spark.read.parquet(path))
    open_per_code = spark.read.parquet(path).where("valid_to IS NULL").groupBy("registry_code").count()
    assert open_per_code.where("count > 1").count() == 0


def test_masked_copy_leaks_no_email(spark, small):
    dim = gold.dim_company(read_source(spark, small, "company_history"))
    published = publish.publish_masked_company(spark, dim)
    leaks = {r["column_name"]: r for r in publish.leak_check(published, dim).collect()}
    assert leaks["email"]["leaked"] == 0 and leaks["email"]["checked"] > 0
    assert published.count() == dim.count()


def test_audits_agree_with_plain_counts(spark, small):
    housing = read_source(spark, small, "housing_raw")
    audit = audits.bronze_period_audit(housing, read_source(spark, small, "tax_raw"))
    h = audit.where("feed = 'housing'").agg(F.sum("row_count"), F.sum("surplus_rows")).first()
    exact = housing.groupBy("period_date").agg(F.count("*").alias("n"), F.count_distinct("record_hash").alias("d"))
    e = exact.agg(F.sum("n"), F.sum(F.col("n") - F.col("d"))).first()
    assert tuple(h) == tuple(e)
    est = audits.approx_bronze_duplicate_rate(housing).join(exact, "period_date").collect()
    assert all(abs(r["distinct_hashes_est"] - r["d"]) <= 0.02 * r["d"] for r in est)
    integrity = audits.bronze_hash_integrity(housing, read_source(spark, small, "tax_raw"),
                                             read_source(spark, small, "tax_lake"))
    assert integrity.where("feed = 'housing'").agg(F.sum("mismatches")).first()[0] == 0


def test_allocated_staffing_counts_each_company_once(spark, small):
    w = gold.Warehouse(spark, small)
    alloc = metrics.allocate_turnover_by_beds(w.fact_accommodation, w.fact_company)
    per_type = metrics.employees_per_100_beds_allocated(alloc, w.dim_accommodation)
    assert per_type.columns == ["type", "quarter_sk", "employees_per_100_beds", "beds_total"]
    current = w.dim_accommodation.where("is_current").select("accommodation_sk")
    staff = alloc.join(current, "accommodation_sk").agg(F.sum("employees_share")).first()[0]
    beds_weighted = per_type.where("employees_per_100_beds IS NOT NULL").agg(
        F.sum(F.col("employees_per_100_beds") * F.col("beds_total") / 100)).first()[0]
    assert abs(beds_weighted - staff) < 1e-6 * max(1.0, staff)


def test_header_variant_usage_matches_plain_python(spark, data_dir):
    import json
    import unicodedata

    spellings = {"ettevõtte registrikood", "ettevotte registrikood", "ettevõtte regnr", "ettevõtte reg nr",
                 "registrikood", "reg nr"}

    def fold(k):
        return unicodedata.normalize("NFKC", k).replace("\u00a0", " ").strip().casefold()

    for folder in ("sf0.001", "odd"):
        housing = read_source(spark, os.path.join(data_dir, folder), "housing_raw")
        expected = {}
        for r in housing.select("period_date", "raw_json").collect():
            payload = json.loads(r["raw_json"]) if r["raw_json"] else {}
            hits = [k for k in payload if fold(k) in spellings]
            for k in hits or [None]:
                cell = expected.setdefault((r["period_date"], k), [0, 0])
                cell[0] += 1
                value = payload.get(k) if k else None
                if k and value is not None and not (isinstance(value, float) and value != value):
                    cell[1] += 1
        got = {(r["period_date"], r["key_name"]): [r["row_count"], r["non_null_rows"]]
               for r in audits.header_variant_usage(housing).collect()}
        assert got == expected


def test_header_variant_usage_counts_unparseable_rows(spark):
    # made-up payloads: one with an old registry spelling, one empty, one not JSON
    rows = [(dt.date(2024, 1, 1), '{"Reg nr": 1}'), (dt.date(2024, 1, 1), "{}"), (dt.date(2024, 1, 1), "not json")]
    df = spark.createDataFrame(rows, "period_date date, raw_json string")
    got = {(r["key_name"], r["row_count"], r["non_null_rows"]) for r in audits.header_variant_usage(df).collect()}
    assert got == {("Reg nr", 1, 1), (None, 2, 0)}


def test_header_variant_usage_counts_like_rows_together(spark):
    # made-up payloads: a spelling in full-width letters, and one with a null value
    rows = [(dt.date(2024, 1, 1), '{"\uff32eg nr": 1, "Rooms": 2}')] * 3 + [(dt.date(2024, 1, 1), '{" REGISTRIKOOD": null, "x": 1}')]
    usage = audits.header_variant_usage(spark.createDataFrame(rows, "period_date date, raw_json string"))
    assert {tuple(r)[1:] for r in usage.collect()} == {("\uff32eg nr", 3, 3), (" REGISTRIKOOD", 1, 0)}
    # no row is multiplied by its keys
    assert "explode(map_entries" not in usage._jdf.queryExecution().optimizedPlan().toString()
