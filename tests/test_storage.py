"""Stored tables: versions, periods, compaction, load reports and the named lake table."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from innledger import storage
from innledger.plans.lake import publish_lake_table
from innledger.plans.loads import load_housing_month
from innledger.sources.bronze import HOUSING_BRONZE, TAX_BRONZE, BronzeTable
from innledger.storage import scratch_path


def test_versioned_table_reads_newest_finished_version(spark):
    table = storage.VersionedTable(spark, storage.scratch_path(spark, "test/versions"))
    assert table.read() is None
    table.write(spark.range(3))
    table.write(spark.range(5))
    # a version whose write never finished has no _SUCCESS marker and is ignored
    unfinished = os.path.join(table.path.replace("file:", ""), "v=99999999T999999999999-unfinished")
    os.makedirs(unfinished)
    assert table.read().count() == 5
    assert len(table.versions()) == 2


def test_rejected_version_never_becomes_the_latest(spark):
    table = storage.VersionedTable(spark, storage.scratch_path(spark, "test/checked"))
    table.write_version(spark.range(3), lambda written: None)

    def reject(written):
        raise ValueError(f"{written.count()} rows")

    with pytest.raises(ValueError, match="5 rows"):
        table.write_version(spark.range(5), reject)
    assert table.read().count() == 3


def test_replace_partition_with_empty_batch_empties_only_that_period(spark):
    path = storage.scratch_path(spark, "test/partitions")
    rows = spark.range(6).select((F.col("id") % 2).alias("p"), F.col("id"))
    rows.write.partitionBy("p").parquet(path)
    storage.replace_partition(rows.where("false"), path, "p", 1)
    back = spark.read.parquet(path)
    assert sorted(r["id"] for r in back.collect()) == [0, 2, 4]
    storage.replace_partitions(rows.where("p = 1"), path, "p", within=None)
    assert spark.read.parquet(path).count() == 6


def bronze(spark, rows):
    return spark.createDataFrame([(dt.date(2025, m, 1), "u", "f", p, h, dt.datetime(2025, m, d)) for m, p, h, d in rows],
                                 "period_date date, source_url string, source_file string, raw_json string, record_hash string, ingested_at timestamp_ntz")


def test_compaction_takes_the_tables_place(spark):
    table = BronzeTable(spark, scratch_path(spark, "test/compaction"), HOUSING_BRONZE, "period_date")
    table.seed(bronze(spark, [(1, "a", "h1", 2), (1, "b", "h1", 3), (1, "c", "h2", 1), (2, "a", "h1", 1), (2, "x", None, 1)]))
    reader = table.read()
    payloads = lambda df: sorted((r["period_date"].month, r["raw_json"]) for r in df.collect())
    with pytest.raises(Exception, match="no such load"):
        table.compact(table.read().withColumn("raw_json", F.raise_error(F.lit("no such load")).cast("string")))
    assert len(payloads(table.read())) == 5  # the failed run changed nothing
    table.compact()
    assert payloads(table.read()) == [(1, "b"), (1, "c"), (2, "a"), (2, "x")]
    assert len(payloads(reader)) == 5  # a reader from before goes on undisturbed
    table.replace_period(bronze(spark, [(2, "new", "h9", 7)]), dt.date(2025, 2, 1))
    assert payloads(table.read()) == [(1, "b"), (1, "c"), (2, "new")]


def test_lake_table_is_created_once_and_only_gains_new_hashes(spark):
    rows = lambda *rows: spark.createDataFrame([(dt.date(2025, m, 1), "latest", "u", "f", p, h, None) for m, p, h in rows], TAX_BRONZE)
    seed, tax = rows((1, "old", "a"), (1, "old", "a"), (1, "none", None)), rows((4, "late", "b"), (1, "x", "b"), (1, "y", "b"), (4, "z", "c"), (4, "new", "a"))
    name = f"lake_{uuid.uuid4().hex}"
    expected = ["none", "old", "old", "x", "y", "z"]
    for bronze_rows, first_rows in ((tax, seed), (tax, seed), (tax, rows((1, "other", "q")))):
        out = publish_lake_table(spark, bronze_rows, first_rows, name, "taxes")
        assert sorted(r["raw_json"] for r in out.collect()) == expected
    assert sorted(r[0] for r in spark.sql(f"SELECT raw_json FROM {name}.taxes").collect()) == expected
    assert spark.table(f"{name}.taxes").schema == TAX_BRONZE


def test_loads_report_what_they_dropped(spark):
    path = scratch_path(spark, "test/load_report")
    lines = [("f", 1, "10", "Inn", "5"), ("f", 2, "10", "Inn", "5"), ("g", 1, "10", "Inn", "5"), ("f", 3, "10", "Inn", "NA"), ("f", 4, "10", "Inn", "-1"), ("f", 5, "10", "INN", "5")]
    extract = spark.createDataFrame([(*r, dt.date(2025, 1, 1)) for r in lines], "source_file string, line_no long, registry_code string, object_name string, beds_total string, period_date date")
    load_housing_month(spark, extract, path, dt.date(2025, 1, 1))
    # a missing and a negative capacity both count as 0
    assert [tuple(r) for r in BronzeTable(spark, path, HOUSING_BRONZE, "period_date").load_reports().collect()] == [(dt.date(2025, 1, 1), 6, 3, 3)]
