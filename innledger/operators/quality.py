"""Data-quality checks: each returns failing rows or a one-row failure count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_keys(df: DataFrame, column: str) -> Column:
    """Aggregate: rows whose ``column`` is NULL."""
    return F.count_if(F.col(column).isNull()).cast("bigint")


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` that occur more than once."""
    return df.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1").select(column)


def orphan_rows(df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows whose non-NULL ``column`` has no parent row."""
    keys = parent.select(F.col(parent_column).alias(column))
    return df.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def any_negative(columns: Sequence[str]) -> Column:
    """True when any of the columns is below zero."""
    return F.least(*[F.col(c) for c in columns]) < 0 if len(columns) > 1 else F.col(columns[0]) < 0


def report(counts: DataFrame, severity: str = "warn") -> DataFrame:
    """Add severity and status to (check_name, failures) rows.

    A check with failures gets the check's severity as its status ('warn'
    lets the job succeed, 'error' should stop it); otherwise it passes.
    """
    return counts.select(
        "check_name",
        F.col("failures").cast("bigint").alias("failures"),
        F.lit(severity).alias("severity"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit(severity)).alias("status"),
    )


def count_rows(df: DataFrame, name: str) -> DataFrame:
    """One (check_name, failures) row counting ``df``'s rows."""
    return df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check_name"), "failures")


class CheckFailed(RuntimeError):
    """Raised when a gate check fails."""
