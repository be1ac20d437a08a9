"""Regularised least squares over sparse rows, for any number of rows and variables."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innledger.operators.order import running_total
from innledger.storage import stored

#: Up to this many variables the normal equations (a square of that side) are solved at once.
DIRECT_VARIABLES = 2_000


def ridge_effects(values: DataFrame, targets: DataFrame, direct: int = DIRECT_VARIABLES, tolerance: float = 2e-4) -> DataFrame:
    """``variable, effect``: the weights ``w`` that with an intercept ``b`` minimise
    the sum of ``(y - b - sum of w*x)^2`` over all rows, plus the sum of ``w^2``.

    ``values`` has ``row, variable, x`` where ``x`` is not 0, each pair once;
    ``targets`` has ``row, y``.  Few variables are solved for directly.  More
    are found by conjugate gradients: the rows stay packed on the executors,
    every step is one pass over them, and only vectors of 8 bytes a variable
    travel, as in Spark's own linear models.  The distance to the exact weights
    is at most ``tolerance``.
    """
    n, mean = targets.agg(F.count("*"), F.avg("y")).first()
    rows = stored(values.join(targets.select("row", (F.col("y") - F.lit(mean)).alias("y")), "row"), "regression-values")
    sums = rows.groupBy("variable").agg(F.sum("x").alias("s"), F.sum(F.col("x") * F.col("x")).alias("xx"), F.sum(F.col("x") * F.col("y")).alias("r"))
    sums = stored(sums, "regression-sums")
    variables = sums.count()
    if not variables:
        return sums.select("variable", F.col("r").alias("effect"))
    return _solved(rows, sums, n) if variables <= direct else _approached(rows, sums, n, tolerance)


def _solved(rows: DataFrame, sums: DataFrame, n: int) -> DataFrame:
    # a bounded number of variables: they are numbered in one task, and a row lists each once at most
    numbered = stored(sums.withColumn("k", F.row_number().over(Window.orderBy("variable")) - 1), "regression-variables")
    lists = rows.join(numbered.select("variable", "k"), "variable").groupBy("row").agg(F.collect_list(F.struct("k", "x")).alias("v"))
    pairs = lists.select("v", F.explode("v").alias("a")).select("a", F.explode("v").alias("b")).where("a.k <= b.k")
    products = pairs.groupBy(F.col("a.k").alias("i"), F.col("b.k").alias("j")).agg(F.sum(F.col("a.x") * F.col("b.x")).alias("p")).toArrow()
    table = numbered.orderBy("k").select("s", "r").toArrow()
    s, r = (table[c].to_numpy() for c in ("s", "r"))
    i, j, p = (products[c].to_numpy() for c in ("i", "j", "p"))
    normal = np.eye(len(s)) - np.outer(s, s) / n
    normal[i, j] += p
    normal[j[i != j], i[i != j]] += p[i != j]
    weights = np.linalg.solve(normal, r)
    solved = numbered.sparkSession.createDataFrame(list(enumerate(weights.tolist())), "k int, effect double")
    return numbered.join(solved, "k").select("variable", "effect")


def _approached(rows: DataFrame, sums: DataFrame, n: int, tolerance: float) -> DataFrame:
    spark = sums.sparkSession
    ordered = running_total(sums.withColumn("one", F.lit(1)), "one", ["variable"], "regression-order", before="k")
    numbered = stored(ordered.drop("one"), "regression-variables")
    lists = rows.join(numbered.select("variable", "k"), "variable").groupBy("row").agg(F.collect_list(F.struct("k", "x")).alias("v"))
    lists = stored(lists.select("v.k", "v.x"), "regression-rows")

    def packed(batches):
        for batch in batches:
            k, x = batch.column("k"), batch.column("x")
            lengths = k.value_lengths().to_numpy(zero_copy_only=False)
            block = np.repeat(np.arange(len(lengths)), lengths), k.flatten().to_numpy(), x.flatten().to_numpy()
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    blocks = lists.mapInArrow(packed, "block binary").rdd.map(lambda r: pickle.loads(r[0])).persist(StorageLevel.MEMORY_AND_DISK)
    table = numbered.select("k", "s", "r", "xx").toArrow().sort_by("k")
    s, r, xx = (table[c].to_numpy().copy() for c in ("s", "r", "xx"))

    def product(p: np.ndarray) -> np.ndarray:
        """The normal equations' matrix times ``p``, summed over all rows where they lie."""
        sent = spark.sparkContext.broadcast(p)

        def part(found):
            total = np.zeros(len(sent.value))
            for row, k, x in found:
                fit = np.bincount(row, x * sent.value[k])
                np.add.at(total, k, x * fit[row])
            yield total

        q = blocks.mapPartitions(part).treeReduce(np.add)
        sent.unpersist()
        return q - s * (s @ p / n) + p

    scale = xx - s * s / n + 1
    weights, p = np.zeros(len(s)), r / scale
    rz = r @ p
    # the penalty keeps all eigenvalues at 1 or above, so the weights are no farther off than the residual is long
    while r @ r > tolerance ** 2:
        ap = product(p)
        step = rz / (p @ ap)
        weights += step * p
        r -= step * ap
        z = r / scale
        rz, before = r @ z, rz
        p = z + rz / before * p
    blocks.unpersist()
    solved = spark.createDataFrame(pa.table({"k": np.arange(len(weights)), "effect": weights}))
    return numbered.join(solved, "k").select("variable", "effect")
