"""Cleaning operators: headers, missing tokens, clamps and duplicates."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

NBSP = " "


def canonical_header(name: str) -> str:
    """NFKC form, no-break spaces made spaces, ends trimmed."""
    return unicodedata.normalize("NFKC", name).replace(NBSP, " ").strip()


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its canonical header (metadata only)."""
    return df.toDF(*[canonical_header(c) for c in df.columns])


def alias_headers(df: DataFrame, aliases: Iterable[str], target: str) -> DataFrame:
    """Map header spellings equal (ignoring case) to one of ``aliases`` onto ``target``.

    When several columns map onto the target, the first non-NULL value wins,
    in column order.  Other columns are unchanged.
    """
    wanted = {a.casefold() for a in aliases} | {target.casefold()}
    hits = [c for c in df.columns if canonical_header(c).casefold() in wanted]
    if not hits:
        return df
    merged = F.coalesce(*[F.col(f"`{c}`") for c in hits]) if len(hits) > 1 else F.col(f"`{hits[0]}`")
    out, placed = [], False
    for c in df.columns:
        if c in hits:
            if not placed:
                out.append(merged.alias(target))
                placed = True
        else:
            out.append(F.col(f"`{c}`"))
    return df.select(*out)


def null_tokens(df: DataFrame, columns: Sequence[str], tokens: Sequence[str]) -> DataFrame:
    """Whole text cells equal to a missing-value token become NULL."""
    listed = ", ".join("'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in tokens)
    return df.withColumns(
        {c: F.expr(f"CASE WHEN `{c}` IN ({listed}) THEN CAST(NULL AS STRING) ELSE `{c}` END") for c in columns}
    )


def clamp_non_negative(df: DataFrame, columns: Sequence[str], zero: str = "0") -> DataFrame:
    """NULL and negative values become zero in the listed columns; absent ones are skipped.

    Text cells compare by their numeric value and non-numeric text stays;
    numeric columns are clamped with ``greatest`` (NaN should be nulled first).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    updates = {}
    for c in columns:
        if c not in types:
            continue
        col = F.col(f"`{c}`")
        if isinstance(types[c], StringType):
            updates[c] = F.when(col.isNull() | (col.try_cast("double") < 0), F.lit(zero)).otherwise(col)
        elif isinstance(types[c], NumericType):
            updates[c] = F.greatest(F.coalesce(col, F.lit(0)), F.lit(0)).cast(types[c])
    return df.withColumns(updates) if updates else df


def dedupe_rows(df: DataFrame, columns: Sequence[str], keep_min: Sequence[str] = (), copies: str | None = None) -> DataFrame:
    """One row per distinct tuple of ``columns``.

    Columns in ``keep_min`` are not compared; the least value among the
    duplicates is kept, so the result is deterministic.  ``copies`` names a
    column that tells how many rows each one stands for.  Runs as a hash
    aggregate with a map-side partial step.
    """
    cols = [F.col(f"`{c}`") for c in columns]
    found = [F.min(F.col(f"`{c}`")).alias(c) for c in keep_min] + ([F.count("*").alias(copies)] if copies else [])
    return df.groupBy(*cols).agg(*found) if found else df.select(*cols).distinct()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Keep the newest row per key: the first row under ``order``.

    ``order`` lists column names, compared descending, or sort Columns
    (such as ``F.col("x").asc()``) used as given.
    """
    ordering = [F.col(o).desc() if isinstance(o, str) else o for o in order]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Keep the row with the greatest ``order`` tuple per key, as an aggregate.

    Same result as :func:`latest_per_key` for distinct order tuples, but runs
    as ``max_by`` with a map-side partial aggregate, so a key holding a large
    share of all rows never lands whole in one task.
    """
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[(F.col(o) if isinstance(o, str) else o) for o in order])
    packed = F.max_by(F.struct(*[F.col(f"`{c}`") for c in others]), ordering).alias("_row")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col("_row").getField(c).alias(c) for c in others])
