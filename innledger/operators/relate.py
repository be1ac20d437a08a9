"""Joining and aggregating operators: as-of lookups, anti-joins, per-key picks, allocation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def _quoted(name: str) -> str:
    return f"`{name}`"


def as_of_lookup(
    probes: DataFrame,
    versions: DataFrame,
    *,
    key: str,
    at: str,
    valid_from: str,
    valid_to: str,
    value: Column | str,
    value_name: str = "value",
    tie: Sequence[str] = (),
    fallback: bool = True,
    matched_name: str | None = None,
    carry: Sequence[str] = (),
    distinct: bool = True,
) -> DataFrame:
    """Point-in-time lookup of a versioned table.

    For each distinct ``(key, at)`` of ``probes`` pick the version of ``key``
    with ``valid_from <= at < valid_to`` (NULL ``valid_to`` is open), the one
    with the greatest ``(valid_from, *tie)`` when several cover ``at``.  With
    ``fallback`` a probe that no version covers takes the version with the
    least ``(valid_from, *tie)``; otherwise it gets NULL.  Unknown keys get
    NULL.  ``carry`` names further probe columns passed through.  With
    ``distinct=False`` the caller promises the probe rows are already
    distinct, which saves a shuffle: pre-aggregated fact rows can be looked
    up in place, without a join back to their probes.

    The range test lives inside an aggregate over an equi-join on the key,
    so there is no nested-loop join; probes are made distinct first, so the
    join input is bounded by keys x points in time, not by fact rows.
    """
    q = _quoted
    p = probes.selectExpr(q(key), q(at), *[q(c) for c in carry])
    if distinct:
        p = p.distinct()
    v = versions.select(
        F.col(key).alias("_k"),
        F.col(valid_from).alias("_vf"),
        F.col(valid_to).alias("_vt"),
        _c(value).alias("_val"),
        *[F.col(t).alias(f"_tie{i}") for i, t in enumerate(tie)],
    ).where(F.col("_k").isNotNull())
    j = p.join(v, p[key] == v["_k"], "left")
    order = "struct(_vf" + "".join(f", _tie{i}" for i in range(len(tie))) + ")"
    covered = f"(_k IS NOT NULL AND _vf <= {q(at)} AND (_vt IS NULL OR {q(at)} < _vt))"
    aggs = [F.expr(f"max_by(_val, CASE WHEN {covered} THEN {order} END) AS _hit"),
            F.expr(f"max({covered}) AS _matched")]
    if fallback:
        aggs.append(F.expr(f"min_by(_val, CASE WHEN _k IS NOT NULL THEN {order} END) AS _first"))
    out = j.groupBy(key, at, *carry).agg(*aggs)
    chosen = "CASE WHEN _matched THEN _hit ELSE _first END" if fallback else "_hit"
    cols = [q(key), q(at), *[q(c) for c in carry], f"{chosen} AS {q(value_name)}"]
    if matched_name:
        cols.append(f"coalesce(_matched, false) AS {q(matched_name)}")
    return out.selectExpr(*cols)


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is absent from ``other`` (NULL keys in ``other`` match nothing)."""
    return df.join(other.select(*keys), list(keys), "left_anti")


def last_non_null(df: DataFrame, keys: Sequence[str], columns: Sequence[str], order: Sequence[Column | str],
                  default: Column | None = None) -> DataFrame:
    """One value per key and column, chosen column by column.

    Among the key's rows with a non-NULL value, the value of the row with the
    greatest ``order`` tuple, then the greatest value.  Runs as ``max_by``
    aggregates with a map-side partial step.
    """
    ords = [_c(o) for o in order]
    aggs = []
    for c in columns:
        pick = F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(*ords, F.col(c))))
        if default is not None:
            pick = F.coalesce(pick, default)
        aggs.append(pick.alias(c))
    return df.groupBy(*keys).agg(*aggs)


def allocate_by_weight(df: DataFrame, keys: Sequence[str], weight: str,
                       measures: dict[str, str]) -> DataFrame:
    """Spread per-group measures over the group's rows in proportion to ``weight``.

    ``measures`` maps an output share column to the measure column.  A group
    whose weights sum to 0 gets NULL shares.  The weight total is a
    partial aggregate joined back on the group key, so one heavy group is
    never gathered in a single task.
    """
    totals = df.groupBy(*keys).agg(F.sum(weight).alias("_total"))
    j = df.join(totals, list(keys), "inner")
    shares = {
        out: F.try_divide(F.col(m).cast("double") * F.col(weight).cast("double"), F.col("_total").cast("double"))
        for out, m in measures.items()
    }
    shares = {k: F.when(F.col("_total") != 0, v) for k, v in shares.items()}
    return j.withColumns(shares).drop("_total")
