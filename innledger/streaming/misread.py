"""Watching landed files for cells that the warehouse would silently lose or change.

The loads turn a negative capacity into 0 and an unreadable number into 0 or
nothing, and lines without a key reach no fact.  This stream reports such cells
as the files land, so that the publisher can mend them before anyone analyses
the figures.  Findings go to a table through Spark's file sink, which records
each finished batch: a line is reported once, also when the stream is stopped
and started again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger import storage
from innledger.functions.columns import trim_ascii
from innledger.plans import headers as H
from innledger.sources.tables import source_path

FINDINGS = "feed string, source_file string, line_no bigint, column_name string, problem string, value string"
CAPACITIES = [c for c, header in H.HOUSING_HEADERS.items() if header in H.CAPACITY_HEADERS]
FIGURES = [c for c in H.TAX_HEADERS if c[-3:] in ("_q1", "_q2", "_q3", "_q4")]

NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
WHOLE_NUMBER = r"\A-?[0-9]+(\.0)?\z"
BELOW_ZERO = r"\A-[0-9.]*[1-9]"


def _present(column: str) -> Column:
    """The cell, or NULL if it holds one of the texts that stand for a missing value."""
    return F.when(~F.col(column).isin(*H.MISSING_TOKENS), F.col(column))


def _no_key(*columns: str) -> Column:
    blank = [F.coalesce(trim_ascii(_present(c)), F.lit("")) == "" for c in columns]
    return F.when(F.forall(F.array(*blank), lambda b: b), "missing key")


def _capacity(column: str) -> Column:
    c = _present(column)
    return F.when(c.rlike(NUMBER) & c.rlike(BELOW_ZERO), "negative capacity").when(~c.rlike(WHOLE_NUMBER), "unreadable number")


def _faults(lines: DataFrame, feed: str, problems: dict[str, Column]) -> DataFrame:
    """One row per line and column whose problem is not NULL."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), p.alias("problem"), F.col(c).alias("value")) for c, p in problems.items()])
    return lines.select(F.lit(feed).alias("feed"), "source_file", "line_no", F.inline(F.filter(cells, lambda x: x.problem.isNotNull())))


def housing_faults(lines: DataFrame) -> DataFrame:
    """Register lines without an owner code, old or new, and capacities that are negative or no whole number."""
    return _faults(lines, "housing", {"registry_code": _no_key("registry_code", "reg_nr_old")} | {c: _capacity(c) for c in CAPACITIES})


def tax_faults(lines: DataFrame) -> DataFrame:
    """Tax lines without a taxpayer code or year, and quarterly figures that are no number (negative ones are right)."""
    year = F.when(~F.coalesce(_present("tax_year").rlike(WHOLE_NUMBER), F.lit(False)), "missing key")
    figures = {c: F.when(~_present(c).rlike(NUMBER), "unreadable number") for c in FIGURES}
    return _faults(lines, "tax", {"registry_code": _no_key("registry_code"), "tax_year": year} | figures)


def flag_misread_lines(spark: SparkSession, housing_path: str, tax_path: str, table: str, checkpoint: str) -> DataFrame:
    """Check every landed file not yet seen, add what is found to ``table``, and return all of the table.

    The files' paths may be folders or patterns.
    """
    def landed(path: str) -> DataFrame:
        return spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)

    found = housing_faults(landed(housing_path)).unionByName(tax_faults(landed(tax_path)))
    query = (found.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(FINDINGS).parquet(table)


def flag_misread_lines_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    run = storage.scratch_path(spark, "streams/misread_lines", root)
    # patterns, since a stream reads no single file by its name
    housing, tax = [source_path(source_dir, name) + "*" for name in ("housing_extract", "tax_extract")]
    return flag_misread_lines(spark, housing, tax, f"{run}/findings", f"{run}/checkpoint")


# ---- reference SQL (DuckDB, source tables registered as views by name) ----

def _present_sql(column: str) -> str:
    return f"CASE WHEN {column} NOT IN ({', '.join(repr(t) for t in H.MISSING_TOKENS)}) THEN {column} END"


def _faults_sql(feed: str, column: str, problem: str) -> str:
    return (f"SELECT * FROM (SELECT '{feed}' AS feed, source_file, line_no, '{column}' AS column_name, {problem} AS problem, "
            f"{column} AS value FROM {feed}_extract) WHERE problem IS NOT NULL")


def _no_key_sql(*columns: str) -> str:
    blank = " AND ".join(f"NOT coalesce(regexp_matches({_present_sql(c)}, '[^ \\t\\n\\v\\f\\r]'), false)" for c in columns)
    return f"CASE WHEN {blank} THEN 'missing key' END"


_NUMBER_SQL, _WHOLE_SQL = r"'-?[0-9]+(\.[0-9]+)?'", r"'-?[0-9]+(\.0)?'"

FLAG_MISREAD_LINES_SQL = "\nUNION ALL\n".join(
    [_faults_sql("housing", "registry_code", _no_key_sql("registry_code", "reg_nr_old")),
     _faults_sql("tax", "registry_code", _no_key_sql("registry_code")),
     _faults_sql("tax", "tax_year", f"CASE WHEN NOT coalesce(regexp_full_match({_present_sql('tax_year')}, {_WHOLE_SQL}), false) THEN 'missing key' END")]
    + [_faults_sql("housing", c, f"CASE WHEN regexp_full_match({_present_sql(c)}, {_NUMBER_SQL}) AND try_cast({c} AS DOUBLE) < 0 THEN 'negative capacity' "
                                 f"WHEN NOT regexp_full_match({_present_sql(c)}, {_WHOLE_SQL}) THEN 'unreadable number' END") for c in CAPACITIES]
    + [_faults_sql("tax", c, f"CASE WHEN NOT regexp_full_match({_present_sql(c)}, {_NUMBER_SQL}) THEN 'unreadable number' END") for c in FIGURES])
