"""Slowly changing dimensions (type 2) on plain Parquet tables.

A history holds one row per version with a half-open validity
``[valid_from, valid_to)``; an open version has a NULL ``valid_to``.

* :func:`scd2_merge` applies one snapshot run to a stored history;
* :func:`replay_history` builds the history that running :func:`scd2_merge`
  once per ordered snapshot would give, in one pass with window functions;
* :func:`validity` exposes the history as a dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innledger.functions.columns import OPEN_END, null_safe_equal


def _identity(c: Column) -> Column:
    return c


def version_id(key: Column, start: Column) -> Column:
    """Id of a new version: MD5 of its key and start time."""
    return F.md5(F.concat_ws("|", F.coalesce(key, F.lit("")), start.cast("string")))


def scd2_merge(
    history: DataFrame,
    source: DataFrame,
    *,
    key: str,
    tracked: Sequence[str],
    run_time,
    id_col: str = "scd_id",
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    match_key: Callable[[Column], Column] = _identity,
    distinct_history: bool = False,
) -> DataFrame:
    """Apply one snapshot run at ``run_time`` and return the whole history.

    ``source`` holds one row per matched key with the tracked columns (and
    any other history columns).  Tracked values compare exactly, NULL equal
    to NULL.  An open version whose key left the source, or whose tracked
    values differ, is closed at ``run_time``; every source key left without
    an open version gets a new version ``[run_time, open)``.  Closed
    versions and rows with a NULL key are kept as they are.
    """
    cols = history.columns
    hist = history.distinct() if distinct_history else history
    r = F.lit(run_time).cast("timestamp_ntz")
    is_open = F.col(valid_to).isNull() & F.col(key).isNotNull()
    untouched = hist.where(~is_open)

    open_rows = hist.where(is_open).withColumn("_mk", match_key(F.col(key)))
    src = source.withColumn("_mk", match_key(F.col(key)))
    s_side = src.select("_mk", F.lit(True).alias("_in_src"), *[F.col(t).alias(f"_s_{t}") for t in tracked])
    j = open_rows.join(s_side, "_mk", "left")
    same = F.coalesce(F.col("_in_src"), F.lit(False)) & null_safe_equal(
        [F.col(t) for t in tracked], [F.col(f"_s_{t}") for t in tracked]
    )
    j = j.withColumn("_same", same)
    kept = j.where("_same")
    closed_now = j.where(~F.col("_same")).withColumn(valid_to, r)

    new_src = src.join(kept.select("_mk").distinct(), "_mk", "left_anti")
    new_cols = []
    for c in cols:
        if c == id_col:
            new_cols.append(version_id(F.col(key), r).alias(c))
        elif c == valid_from:
            new_cols.append(r.alias(c))
        elif c == valid_to:
            new_cols.append(F.lit(None).cast("timestamp_ntz").alias(c))
        elif c in src.columns:
            new_cols.append(F.col(c))
        else:
            new_cols.append(F.lit(None).alias(c))
    opened = new_src.select(*new_cols)
    return (
        untouched.select(*cols)
        .unionByName(kept.select(*cols))
        .unionByName(closed_now.select(*cols))
        .unionByName(opened.select(*[F.col(c).cast(history.schema[c].dataType) for c in cols]))
    )


def replay_history(
    snapshots: DataFrame,
    steps: DataFrame,
    *,
    match_key: str,
    tracked: Sequence[str],
    carry: Sequence[str],
    step_col: str = "step",
    run_time_col: str = "run_time",
    id_col: str = "scd_id",
    key_for_id: str | None = None,
) -> DataFrame:
    """History from an empty start after one merge per ordered snapshot.

    ``snapshots`` holds the source of every run: one row per ``(step,
    match_key)`` with the tracked columns and the columns in ``carry``
    (taken from the run that opens a version); a ``match_key`` starting with
    ``_`` is internal and not returned.  ``steps`` lists every run:
    ``step`` (consecutive integers from 1) and its ``run_time``.  A key absent
    from a run is closed at that run; it reopens when it returns.

    Versions are the maximal runs of consecutive steps with equal tracked
    values (gaps and islands), found with window functions partitioned by
    key, so the work is one shuffle however many runs are replayed.
    """
    w = Window.partitionBy(match_key).orderBy(step_col)
    prev = [F.lag(t).over(w) for t in tracked]
    prev_step = F.lag(step_col).over(w)
    starts = (
        prev_step.isNull()
        | (prev_step != F.col(step_col) - 1)
        | ~null_safe_equal([F.col(t) for t in tracked], prev)
    )
    marked = snapshots.withColumn("_start", starts.cast("int"))
    marked = marked.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    values = F.min_by(F.struct(*[F.col(c) for c in list(carry) + list(tracked)]), F.col(step_col))
    runs = marked.groupBy(match_key, "_run").agg(
        F.min(step_col).alias("_first"), F.max(step_col).alias("_last"), values.alias("_v")
    )
    starts_at = steps.select(F.col(step_col).alias("_first"), F.col(run_time_col).alias("_vf"))
    ends_at = steps.select((F.col(step_col) - 1).alias("_last"), F.col(run_time_col).alias("_vt"))
    # steps has one row per run of the job (a handful of periods, never
    # data-sized), so both lookups are broadcast; a version whose last step
    # has no next run stays open
    out = runs.join(F.broadcast(starts_at), "_first").join(F.broadcast(ends_at), "_last", "left")
    vt = F.col("_vt").cast("timestamp_ntz")
    key_col = F.col("_v").getField(key_for_id) if key_for_id else F.col(match_key)
    head = [] if match_key.startswith("_") else [F.col(match_key)]
    return out.select(
        version_id(key_col, F.col("_vf")).alias(id_col),
        *head,
        *[F.col("_v").getField(c).alias(c) for c in list(carry) + list(tracked) if c != match_key],
        F.col("_vf").cast("timestamp_ntz").alias("valid_from"),
        vt.alias("valid_to"),
    )


def validity(df: DataFrame, valid_from: str = "valid_from", valid_to: str = "valid_to") -> list[Column]:
    """``effective_from``, ``effective_to`` (open = year 9999) and ``is_current`` columns."""
    return [
        F.col(valid_from).alias("effective_from"),
        F.coalesce(F.col(valid_to), F.lit(OPEN_END).cast("timestamp_ntz")).alias("effective_to"),
        F.col(valid_to).isNull().alias("is_current"),
    ]
