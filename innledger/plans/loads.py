"""Bronze loads: landed register and tax lines to period-partitioned bronze.

A load takes one period's landed lines (cells as text, keyed by the file's
own column headers), fixes header drift, nulls missing-value tokens, clamps
capacities, drops repeated lines, wraps each line as a JSON payload with its
SHA-256 and replaces the period in bronze.  A gate then checks the period.
Backfills load every landed period in one job with one partition overwrite.
"""

from __future__ import annotations

import datetime as dt
import json
import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger import storage
from innledger.operators.clean import alias_headers, clamp_non_negative, dedupe_rows, normalize_headers, null_tokens
from innledger.operators.quality import CheckFailed
from innledger.plans import headers as H
from innledger.sources import files
from innledger.sources.bronze import HOUSING_BRONZE, TAX_BRONZE, BronzeTable, envelope
from innledger.sources.tables import read_source

HOUSING_URL = "https://opendata.example/accommodation/register/{period:%Y-%m}.csv"
TAX_URL = "https://tax.example/open-data/payments/{which}.csv"
TAX_FILE = "tax_download"


def default_load_time(period: dt.date) -> dt.datetime:
    """04:00 on the fifth day of the period (the feeds' usual load slot)."""
    return dt.datetime(period.year, period.month, 5, 4, 0, 0)


def housing_cells(extract: DataFrame) -> DataFrame:
    """Landed register lines with their cells under canonical headers.

    Extract columns are renamed to the source headers they stand for, the
    headers are normalised and every registry-code spelling is folded into
    the canonical header (first non-NULL wins).
    """
    named = extract.select("period_date", "source_file",
                           *[F.col(c).alias(h) for c, h in H.HOUSING_HEADERS.items() if c in extract.columns])
    named = normalize_headers(named)
    return alias_headers(named, H.REGISTRY_HEADER_ALIASES, H.REGISTRY_HEADER)


#: Column of a batch: how many landed lines a row stands for.
LINES = "lines"


def housing_batch(extract: DataFrame, load_time: dt.datetime | None, source_url: str = HOUSING_URL) -> DataFrame:
    """Bronze rows for every month present in ``extract``.

    Missing tokens become NULL, the six capacities are clamped to 0, then
    lines identical in all cells of a month count once (the least source
    file name is kept).  ``load_time`` NULL means the month's default slot.
    """
    cells = housing_cells(extract)
    heads = [c for c in cells.columns if c not in ("period_date", "source_file")]
    cells = null_tokens(cells, heads, H.MISSING_TOKENS)
    cells = clamp_non_negative(cells, H.CAPACITY_HEADERS)
    cells = dedupe_rows(cells, ["period_date", *heads], keep_min=["source_file"], copies=LINES)
    url = F.replace(F.lit(source_url.replace("{period:%Y-%m}", "\u0000")), F.lit("\u0000"),
                    F.date_format("period_date", "yyyy-MM"))
    when = (F.lit(load_time) if load_time is not None else
            F.make_timestamp_ntz(F.year("period_date"), F.month("period_date"), F.lit(5), F.lit(4), F.lit(0), F.lit(0)))
    values = {"period_date": F.col("period_date"), "source_url": url, "source_file": F.col("source_file"),
              "ingested_at": when.cast("timestamp_ntz")}
    return envelope(cells, {h: h for h in heads}, HOUSING_BRONZE, values, carry=[LINES])


def tax_cells(extract: DataFrame, kind: str) -> DataFrame:
    """Landed tax lines of ``kind`` ('latest', 'historical' or 'both') under source headers."""
    if kind not in ("latest", "historical", "both"):
        raise ValueError(f"unknown kind {kind!r}")
    rows = extract if kind == "both" else extract.where(F.col("which") == kind)
    return rows.select("period_quarter", "which",
                       *[F.col(c).alias(h) for c, h in H.TAX_HEADERS.items() if c in extract.columns])


def tax_batch(extract: DataFrame, kind: str, load_time: dt.datetime | None, source_url: str | None = None,
              source_file: str = TAX_FILE) -> DataFrame:
    """Bronze rows for every quarter present in ``extract``: lines of the kind,
    missing tokens nulled, identical lines once; negatives are kept."""
    cells = tax_cells(extract, kind)
    heads = list(H.TAX_HEADERS.values())
    cells = null_tokens(cells, heads, H.MISSING_TOKENS)
    cells = dedupe_rows(cells, ["period_quarter", *heads], copies=LINES)
    url = source_url or TAX_URL.format(which=kind)
    when = (F.lit(load_time) if load_time is not None else
            F.make_timestamp_ntz(F.year("period_quarter"), F.month("period_quarter"), F.lit(5), F.lit(4), F.lit(0),
                                 F.lit(0)))
    values = {"period_quarter": F.col("period_quarter"), "which": F.lit(kind), "source_url": F.lit(url),
              "source_file": F.lit(source_file), "ingested_at": when.cast("timestamp_ntz")}
    return envelope(cells, {h: h for h in heads}, TAX_BRONZE, values, carry=[LINES])


# ---- gates ----

def gate(table: DataFrame, period: str, value, loaded: int = 0) -> DataFrame:
    """Two checks on one bronze period: row count and duplicate hashes.

    ``row_count`` passes when the period holds rows and at least ``loaded``
    of them; ``duplicate_hashes`` (rows minus distinct hashes) must be 0.
    """
    p = table.where(F.col(period) == F.lit(value))
    counts = p.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("record_hash").alias("d"))
    return counts.select(F.inline(F.array(
        F.struct(F.lit("row_count").alias("check_name"), F.col("n").cast("bigint").alias("value"),
                 ((F.col("n") > 0) & (F.col("n") >= F.lit(loaded))).alias("passed")),
        F.struct(F.lit("duplicate_hashes").alias("check_name"), (F.col("n") - F.col("d")).cast("bigint").alias("value"),
                 ((F.col("n") - F.col("d")) == 0).alias("passed")),
    )))


def gate_periods(table: DataFrame, period: str, loaded: DataFrame) -> DataFrame:
    """The two gate checks for every period in ``loaded`` (period, loaded count) at once."""
    counts = table.groupBy(period).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("record_hash").alias("d"))
    j = loaded.join(counts, period, "left").fillna(0, ["n", "d"])
    return j.select(period, F.inline(F.array(
        F.struct(F.lit("row_count").alias("check_name"), F.col("n").cast("bigint").alias("value"),
                 ((F.col("n") > 0) & (F.col("n") >= F.col("loaded"))).alias("passed")),
        F.struct(F.lit("duplicate_hashes").alias("check_name"), (F.col("n") - F.col("d")).cast("bigint").alias("value"),
                 ((F.col("n") - F.col("d")) == 0).alias("passed")),
    )))


def enforce(checks: DataFrame) -> list:
    """Collect the (few) check rows and raise when any failed."""
    rows = checks.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        raise CheckFailed(f"bronze gate failed: {failed}")
    return rows


# ---- loads ----

def load_housing_month(spark: SparkSession, extract: DataFrame, bronze_path: str, period: dt.date,
                       load_time: dt.datetime | None = None, source_url: str = HOUSING_URL) -> DataFrame:
    """Load month ``period`` into the bronze housing table and gate it.

    Returns the month's bronze rows after the load.
    """
    table = BronzeTable(spark, bronze_path, HOUSING_BRONZE, "period_date")
    table.ensure()
    batch = housing_batch(extract.where(F.col("period_date") == F.lit(period)),
                          load_time or default_load_time(period), source_url)
    staged = storage.write_and_read(batch, storage.scratch_path(spark, "staging/housing"))
    table.replace_period(staged, period)
    loaded = table.report_load(staged, LINES).get(period, 0)
    enforce(gate(table.read(), "period_date", period, loaded))
    return table.scan_period(period)


def load_tax_quarter(spark: SparkSession, extract: DataFrame, bronze_path: str, period: dt.date,
                     kind: str = "both", load_time: dt.datetime | None = None, source_url: str | None = None,
                     source_file: str = TAX_FILE) -> DataFrame:
    """Load quarter ``period`` of kind ``kind`` into the bronze tax table and gate it."""
    table = BronzeTable(spark, bronze_path, TAX_BRONZE, "period_quarter")
    table.ensure()
    batch = tax_batch(extract.where(F.col("period_quarter") == F.lit(period)), kind,
                      load_time or default_load_time(period), source_url, source_file)
    staged = storage.write_and_read(batch, storage.scratch_path(spark, "staging/tax"))
    table.replace_period(staged, period)
    loaded = table.report_load(staged, LINES).get(period, 0)
    enforce(gate(table.read(), "period_quarter", period, loaded))
    return table.scan_period(period)


def _backfill(spark: SparkSession, table: BronzeTable, batch: DataFrame, start: DataFrame | None) -> DataFrame:
    if start is not None and not storage.path_exists(spark, table.path):
        table.seed(start)
    table.ensure()
    staged = storage.write_and_read(batch, storage.scratch_path(spark, f"staging/{table.period}"))
    loaded = staged.groupBy(table.period).agg(F.count(F.lit(1)).alias("loaded"))
    table.replace_periods(staged)
    table.report_load(staged, LINES)
    enforce(gate_periods(table.read(), table.period, loaded))
    return table.read()


def backfill_housing(spark: SparkSession, extract: DataFrame, bronze_path: str, start: DataFrame | None = None,
                     load_time: dt.datetime | None = None, source_url: str = HOUSING_URL) -> DataFrame:
    """Reload every landed month (one overwrite of those partitions) and gate each.

    ``start`` seeds the table when it does not exist yet.  Months not landed
    keep their rows.  Returns the whole table.
    """
    table = BronzeTable(spark, bronze_path, HOUSING_BRONZE, "period_date")
    return _backfill(spark, table, housing_batch(extract, load_time, source_url), start)


def backfill_tax(spark: SparkSession, extract: DataFrame, bronze_path: str, start: DataFrame | None = None,
                 load_time: dt.datetime | None = None, source_url: str | None = None,
                 source_file: str = TAX_FILE) -> DataFrame:
    """Reload every landed tax quarter with kind 'both' and gate each."""
    table = BronzeTable(spark, bronze_path, TAX_BRONZE, "period_quarter")
    return _backfill(spark, table, tax_batch(extract, "both", load_time, source_url, source_file), start)


# ---- jobs over a folder of source tables ----

def _latest(df: DataFrame, column: str):
    return storage.max_value(df, column)


def load_housing_month_job(spark: SparkSession, source_dir: str, period: dt.date | None = None,
                           load_time: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    extract = read_source(spark, source_dir, "housing_extract")
    p = period or _latest(extract, "period_date")
    bronze = storage.scratch_path(spark, "bronze/housing_raw", root)
    return load_housing_month(spark, extract, bronze, p, load_time)


def load_tax_quarter_job(spark: SparkSession, source_dir: str, period: dt.date | None = None, kind: str = "both",
                         load_time: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    extract = read_source(spark, source_dir, "tax_extract")
    p = period or _latest(extract, "period_quarter")
    bronze = storage.scratch_path(spark, "bronze/tax_raw", root)
    return load_tax_quarter(spark, extract, bronze, p, kind, load_time)


def bronze_load_gate_job(spark: SparkSession, source_dir: str, table: str = "housing_raw", period=None,
                         loaded: int = 0) -> DataFrame:
    """Gate one period of a stored bronze table (default: its newest period).

    Returns the two check rows; a failed check is reported as a warning, and
    the loads, which must stop on it, call :func:`enforce` instead.
    """
    df = read_source(spark, source_dir, table)
    col = "period_date" if table == "housing_raw" else "period_quarter"
    p = period or _latest(df, col)
    checks = gate(df, col, p, loaded)
    rows = checks.collect()
    if any(not r["passed"] for r in rows):
        warnings.warn(f"bronze gate failed for {table} {p}: {rows}", stacklevel=2)
    return spark.createDataFrame(rows, checks.schema)


def backfill_housing_history_job(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None,
                                 root: str | None = None) -> DataFrame:
    bronze = storage.scratch_path(spark, "bronze/housing_raw", root)
    return backfill_housing(spark, read_source(spark, source_dir, "housing_extract"), bronze,
                            start=read_source(spark, source_dir, "housing_raw"), load_time=load_time)


def backfill_tax_history_job(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None,
                             root: str | None = None) -> DataFrame:
    bronze = storage.scratch_path(spark, "bronze/tax_raw", root)
    return backfill_tax(spark, read_source(spark, source_dir, "tax_extract"), bronze,
                        start=read_source(spark, source_dir, "tax_raw"), load_time=load_time)


def dropped_duplicates_report_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load every landed month and quarter, and return what the loads report: lines read, dropped as repeats and loaded."""
    housing = BronzeTable(spark, storage.scratch_path(spark, "bronze/housing_raw", root), HOUSING_BRONZE, "period_date")
    tax = BronzeTable(spark, storage.scratch_path(spark, "bronze/tax_raw", root), TAX_BRONZE, "period_quarter")
    backfill_housing(spark, read_source(spark, source_dir, "housing_extract"), housing.path)
    backfill_tax(spark, read_source(spark, source_dir, "tax_extract"), tax.path)
    return (housing.load_reports().select(F.lit("housing").alias("feed"), "*")
            .unionByName(tax.load_reports().select(F.lit("tax").alias("feed"), "*")))


# ---- loads from landed files ----

HOUSING_COLUMN_OF_HEADER = {h: c for c, h in H.HOUSING_HEADERS.items()}
TAX_COLUMN_OF_HEADER = {h: c for c, h in H.TAX_HEADERS.items()}
TAX_LINK_TITLES = {"latest": "Paid taxes, latest", "historical": "Paid taxes, archive"}


def housing_cells_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of every register file in a folder, whatever its format or encoding.

    Workbooks are found by signature and read from their first sheet; other
    files are CSV read in their detected encoding.  A workbook's lines keep
    the CSV file name (``.xlsx`` becomes ``.csv``).
    """
    columns = list(H.HOUSING_HEADERS)
    csv = files.read_csv_folder(spark, folder, HOUSING_COLUMN_OF_HEADER, H.REGISTRY_HEADER_ALIASES)
    books = files.read_workbooks(spark, folder)
    from_books = books.select(
        F.regexp_replace("path", r"\.xlsx$", ".csv").alias("source_file"),
        *[F.element_at("cells", F.lit(h)).alias(c) for c, h in H.HOUSING_HEADERS.items()],
    )
    return csv.select("source_file", *columns).unionByName(from_books.select("source_file", *columns))


def load_housing_files(spark: SparkSession, folder: str, bronze_path: str, period: dt.date,
                       load_time: dt.datetime | None = None, source_url: str = HOUSING_URL) -> DataFrame:
    """Monthly load from the landed files of month ``period`` in ``folder``.

    Every file is read and staged before bronze is touched, so an unreadable
    file fails the job with bronze unchanged.
    """
    cells = housing_cells_from_files(spark, folder).withColumn("period_date", F.lit(period).cast("date"))
    staged = storage.write_and_read(cells, storage.scratch_path(spark, "staging/housing_files"))
    return load_housing_month(spark, staged, bronze_path, period, load_time, source_url)


def tax_links(pages: DataFrame, page_id: int, kinds: Sequence[str]) -> dict[str, str]:
    """The download href of each file kind on one publisher page; fails when one is missing."""
    hrefs = {}
    for kind in kinds:
        row = files.resolve_links(pages.where(F.col("page_id") == page_id), TAX_LINK_TITLES[kind]).first()
        if row is None or row["href"] is None:
            raise CheckFailed(f"page {page_id} has no link titled {TAX_LINK_TITLES[kind]!r}")
        hrefs[kind] = row["href"]
    return hrefs


def load_tax_files(spark: SparkSession, pages: DataFrame, page_id: int, landing: str, bronze_path: str,
                   period: dt.date, kind: str = "both", load_time: dt.datetime | None = None,
                   source_url: str | None = None, source_file: str = TAX_FILE) -> DataFrame:
    """Quarterly load from the tax files linked on a publisher page.

    The files are found through their anchor titles, read as text aligned by
    header name (the historical file has no data date) and loaded as
    :func:`load_tax_quarter` does.
    """
    kinds = ["latest", "historical"] if kind == "both" else [kind]
    hrefs = tax_links(pages, page_id, kinds)
    parts = []
    for k in kinds:
        df = files.read_csv_files(spark, [files.href_path(landing, hrefs[k])], TAX_COLUMN_OF_HEADER)
        parts.append(df.drop("source_file").withColumn("which", F.lit(k)))
    extract = parts[0]
    for p in parts[1:]:
        extract = extract.unionByName(p)
    extract = extract.withColumn("period_quarter", F.lit(period).cast("date"))
    staged = storage.write_and_read(extract, storage.scratch_path(spark, "staging/tax_files"))
    return load_tax_quarter(spark, staged, bronze_path, period, kind, load_time, source_url, source_file)


# ---- reference SQL (DuckDB, source tables registered as views by name) ----

BRONZE_LOAD_GATE_SQL = """
WITH r AS (
  SELECT count(*) AS n, count(DISTINCT record_hash) AS d FROM housing_raw
  WHERE period_date = (SELECT max(period_date) FROM housing_raw)
)
SELECT 'row_count' AS check_name, n::BIGINT AS value, n > 0 AS passed FROM r
UNION ALL
SELECT 'duplicate_hashes', (n - d)::BIGINT, n - d = 0 FROM r
"""


def _json_sql(cells: dict[str, str]) -> str:
    """DuckDB text of the canonical JSON object of ``cells`` (header -> SQL expression)."""
    def esc(v: str) -> str:
        # DuckDB string literals take backslashes as they are
        out = f"replace(replace({v}, '\\', '\\\\'), '\"', '\\\"')"
        out = f"replace(replace(replace({out}, chr(10), '\\n'), chr(13), '\\r'), chr(9), '\\t')"
        for code in [c for c in range(32) if c not in (9, 10, 13)]:
            out = f"replace({out}, chr({code}), '\\u{code:04x}')"
        return out

    parts = []
    for i, key in enumerate(sorted(cells)):
        lead = ("" if i == 0 else ", ") + json.dumps(key, ensure_ascii=False) + ": "
        v = cells[key]
        lead_sql = "'" + lead.replace("'", "''") + "'"
        parts.append(f"{lead_sql} || CASE WHEN {v} IS NULL THEN 'null' ELSE '\"' || {esc(v)} || '\"' END")
    return "'{' || " + " || ".join(parts) + " || '}'"


def _tokens_sql(v: str) -> str:
    listed = ", ".join("'" + t.replace("'", "''") + "'" for t in H.MISSING_TOKENS)
    return f"CASE WHEN {v} IN ({listed}) THEN NULL ELSE {v} END"


def _housing_load_sql(months: str) -> str:
    cols = {h: c for c, h in H.HOUSING_HEADERS.items() if c != "reg_nr_old"}
    cells = {}
    for head, col in cols.items():
        expr = f"coalesce({col}, reg_nr_old)" if head == H.REGISTRY_HEADER else col
        expr = _tokens_sql(expr)
        if head in H.CAPACITY_HEADERS:
            expr = f"CASE WHEN ({expr}) IS NULL OR try_cast(({expr}) AS DOUBLE) < 0 THEN '0' ELSE ({expr}) END"
        cells[head] = expr
    names = {h: f"c{i}" for i, h in enumerate(sorted(cells))}
    return f"""
WITH cells AS (
  SELECT period_date, source_file, {", ".join(f"{e} AS {names[h]}" for h, e in cells.items())}
  FROM housing_extract WHERE {months}
), lines AS (
  SELECT period_date, min(source_file) AS source_file, {", ".join(names.values())}
  FROM cells GROUP BY period_date, {", ".join(names.values())}
), payloads AS (
  SELECT period_date, source_file, {_json_sql(names)} AS raw_json FROM lines
)
SELECT period_date, 'https://opendata.example/accommodation/register/' || strftime(period_date, '%Y-%m') || '.csv'
         AS source_url,
       source_file, raw_json, sha256(raw_json) AS record_hash,
       CAST(period_date + INTERVAL 4 DAY + INTERVAL 4 HOUR AS TIMESTAMP) AS ingested_at
FROM payloads
"""


def _tax_load_sql(quarters: str) -> str:
    cells = {h: _tokens_sql(c) for c, h in H.TAX_HEADERS.items()}
    names = {h: f"c{i}" for i, h in enumerate(sorted(cells))}
    return f"""
WITH cells AS (
  SELECT period_quarter, {", ".join(f"{e} AS {names[h]}" for h, e in cells.items())}
  FROM tax_extract WHERE {quarters}
), lines AS (
  SELECT DISTINCT period_quarter, {", ".join(names.values())} FROM cells
), payloads AS (
  SELECT period_quarter, {_json_sql(names)} AS raw_json FROM lines
)
SELECT period_quarter, 'both' AS which, 'https://tax.example/open-data/payments/both.csv' AS source_url,
       'tax_download' AS source_file, raw_json, sha256(raw_json) AS record_hash,
       CAST(period_quarter + INTERVAL 4 DAY + INTERVAL 4 HOUR AS TIMESTAMP) AS ingested_at
FROM payloads
"""


LOAD_HOUSING_MONTH_SQL = _housing_load_sql("period_date = (SELECT max(period_date) FROM housing_extract)")
LOAD_TAX_QUARTER_SQL = _tax_load_sql("period_quarter = (SELECT max(period_quarter) FROM tax_extract)")
BACKFILL_HOUSING_HISTORY_SQL = (
    "SELECT period_date, source_url, source_file, raw_json, record_hash, ingested_at FROM housing_raw "
    "WHERE period_date NOT IN (SELECT period_date FROM housing_extract)\nUNION ALL\nSELECT * FROM ("
    + _housing_load_sql("true") + ")")
BACKFILL_TAX_HISTORY_SQL = (
    "SELECT period_quarter, which, source_url, source_file, raw_json, record_hash, ingested_at FROM tax_raw "
    "WHERE period_quarter NOT IN (SELECT period_quarter FROM tax_extract)\nUNION ALL\nSELECT * FROM ("
    + _tax_load_sql("true") + ")")
DROPPED_DUPLICATES_REPORT_SQL = f"""
SELECT feed, period, lines_read, lines_read - rows_loaded AS lines_dropped, rows_loaded
FROM (
  SELECT 'housing' AS feed, period_date AS period, count(*) AS lines_read FROM housing_extract GROUP BY ALL
  UNION ALL SELECT 'tax', period_quarter, count(*) FROM tax_extract GROUP BY ALL
) JOIN (
  SELECT 'housing' AS feed, period_date AS period, count(*) AS rows_loaded FROM ({_housing_load_sql("true")}) GROUP BY ALL
  UNION ALL SELECT 'tax', period_quarter, count(*) FROM ({_tax_load_sql("true")}) GROUP BY ALL
) USING (feed, period)
"""
