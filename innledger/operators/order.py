"""Running totals and medians over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innledger.storage import stored


def running_total(df: DataFrame, value: str, order_by: Sequence[str], name: str,
                  within: Sequence[str] = (), before: str = "before") -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows ahead of each row.

    Rows are ordered by ``order_by``, separately for each ``within`` group.
    Two passes: rows are range-partitioned and stored with their partition
    number; the totals of the partitions give every partition its base, and a
    window adds up inside one partition only.  So a group that holds most of
    the rows is spread over many tasks.  ``order_by`` has to order the rows of
    a group fully (else ties are ordered arbitrarily, but once and for all).
    """
    keys = [*within, *order_by]
    parted = stored(df.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()), name)
    totals = parted.groupBy(*within, "_part").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(*[F.col(k).alias(f"_{k}") for k in within], F.col("_part").alias("_at"),
                          F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    same = F.col("_part") == F.col("_at")
    for k in within:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    inside = (Window.partitionBy(*within, "_part").orderBy(*order_by)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (parted.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(bases, same)
            .withColumn(before, F.col("_base") + F.col("_inside"))
            .select(*df.columns, before))


def group_medians(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """``keys`` and ``name``: the exact median of each group, the mean of the middle two for an even number of rows.

    Rows are numbered in order over all tasks, so a group that holds most of
    them is never sorted in one place.  Rows without a value don't count.
    """
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_value"), F.lit(1).alias("_one"))
    placed = stored(running_total(rows, "_one", ["_value"], "median-order", within=keys, before="_place"), "median-places")
    sizes = placed.groupBy(*keys).agg(F.count("*").alias("_rows"))
    sizes = sizes.select(*[F.col(k).alias(f"_of_{k}") for k in keys], "_rows")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    middle = F.abs(F.col("_place") * 2 + 1 - F.col("_rows")) <= 1
    return placed.join(sizes, same).where(middle).groupBy(*keys).agg(F.avg("_value").alias(name))
