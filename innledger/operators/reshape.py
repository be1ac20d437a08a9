"""Reshaping operators: unpivot, tag explosion and date spines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def unpivot_groups(
    df: DataFrame,
    keep: Sequence[str],
    groups: Sequence[tuple[int, dict[str, Column]]],
    index_name: str,
) -> DataFrame:
    """Turn one wide row into one row per group of measures.

    ``groups`` is a list of (index, {measure name: expression}); every group
    gives one output row with ``index_name`` = index and the measures, even
    when all of them are NULL.  One pass over the input, no join.
    """
    structs = [
        F.struct(F.lit(idx).alias(index_name), *[expr.alias(name) for name, expr in measures.items()])
        for idx, measures in groups
    ]
    return df.select(*[F.col(c) for c in keep], F.inline(F.array(*structs)))


def explode_tags(df: DataFrame, keep: Sequence[str], text_columns: Sequence[str], out: str,
                 separators: str = r"[,;\r\n]") -> DataFrame:
    """Split text columns into one row per tag.

    Each text is split at every separator, pieces are trimmed of spaces
    (U+0020 only) and empty pieces are dropped.  Case is kept.
    """
    pieces = F.flatten(F.array(*[F.coalesce(F.split(F.col(c), separators), F.array().cast("array<string>"))
                                 for c in text_columns]))
    trimmed = F.transform(pieces, lambda p: F.regexp_replace(p, r"^ +| +$", ""))
    kept = F.filter(trimmed, lambda p: p != "")
    return df.select(*[F.col(c) for c in keep], F.explode(kept).alias(out))


def date_spine(spark: SparkSession, start: str, end: str, step_months: int = 3, name: str = "d") -> DataFrame:
    """One row every ``step_months`` from ``start`` to ``end``; reversed bounds give ``start`` alone."""
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    seq = F.sequence(s, F.greatest(s, e), F.expr(f"INTERVAL {step_months} MONTHS"))
    return spark.range(1).select(F.explode(seq).alias(name))
