"""Recommended session settings for the warehouse's jobs.

These change only how Spark executes, never what a query returns, and a
setting the caller already chose is left alone.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    # re-plan at run time: coalesce small shuffles, split skewed join
    # partitions (one owner holds a large share of the register)
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def tune(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Apply the recommended settings that are not set explicitly yet."""
    settings = dict(RECOMMENDED, **(overrides or {}))
    for key, value in settings.items():
        if spark.conf.get(key, None) in (None, "") or key in (overrides or {}):
            spark.conf.set(key, value)
