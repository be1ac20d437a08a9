"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, served in
proportion to its target: a document's virtual time is the words of its source
served up to its middle, divided by the source's target.  Sorting all documents
of all sources by virtual time interleaves them in the wanted proportions at
every point, and the mix is the part of that order that fits the total budget.
A source whose target exceeds its size is served a second time over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.llm.common import running_total, stored, text_or_empty, word_count
from innledger.sources.tables import read_source

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
BUDGET_PERCENT = 150
MAX_REPEATS = 2
SEED = 17


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, budget_percent: int = BUDGET_PERCENT,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: the words each source should give; ``sizes`` has ``source, source_size``.

    The budget is shared by weight.  No source gives more than ``max_repeats``
    times its size; what is left over goes to the others by weight, until none
    is above.
    """
    order = sizes.select("source", "source_size", F.lit(1).alias("one"), F.col("source").isNull().alias("last"))
    place = running_total(order, "one", ["last", "source"], "mix-sources", before="place")
    w = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    shared = stored(place.select("source", "source_size", w.alias("weight"), (F.col("source_size") * max_repeats).alias("most")), "mix-weights")
    level = None  # words per unit of weight
    while True:
        full = F.lit(False) if level is None else F.col("most") <= F.lit(level) * F.col("weight")
        r = shared.agg(F.sum("source_size").alias("total"), F.sum(F.when(full, F.col("most")).otherwise(0)).alias("used"),
                       F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("open")).first()
        if not r["open"]:
            break
        new = (r["total"] * budget_percent / 100 - r["used"]) / r["open"]
        if level is not None and new <= level:
            break
        level = new
    share = F.col("weight") * F.lit(level).cast("double")
    return shared.select("source", "source_size", F.least(share, F.col("most").cast("double")).alias("target"))


def mixed(docs: DataFrame, weights: Sequence[int] = WEIGHTS, budget_percent: int = BUDGET_PERCENT,
          max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """``doc_id, size, source, source_size, target, repeats`` for every row.

    ``repeats`` says how often the mix takes the document, always as a whole.
    Sizes are words; a null text has none, and documents without words are
    taken like those around them.  The order depends on ``doc_id``, text size
    and ``seed`` only, so a rerun gives the same mix; repeated rows are
    documents of their own.  An empty table gives no rows.
    """
    sizes = docs.select("doc_id", "source", word_count(text_or_empty()).alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id").alias("shuffled"))
    queued = running_total(sizes, "size", ["shuffled", "doc_id", "size"], "mix-queues", within=["source"], before="served")
    queued = queued.withColumn("row", F.monotonically_increasing_id())
    queued = stored(queued, "mix-queued")
    totals = source_targets(queued.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget_percent, max_repeats)
    totals = stored(totals, "mix-targets").withColumnRenamed("source", "_source")
    queued = queued.join(totals, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rounds = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("round")
    middle = (F.col("served") + F.col("round") * F.col("source_size") + F.col("size") / 2) / F.col("target")
    served = queued.select("*", rounds).withColumn("time", F.when(F.col("target") > 0, middle).otherwise(F.lit(0.0)))
    narrow = served.select("row", "round", "size", "time")
    ordered = running_total(narrow, "size", ["time", "row", "round"], "mix-order", before="mixed")
    budget = totals.agg(F.sum("target")).first()[0] or 0.0
    taken = (ordered.where(F.col("mixed") + F.col("size") / 2 <= F.lit(budget))
             .groupBy("row").agg(F.count("*").alias("repeats")).withColumnRenamed("row", "_row"))
    return (queued.join(taken, F.col("row") == F.col("_row"), "left")
            .select("doc_id", "size", "source", "source_size", "target", F.coalesce("repeats", F.lit(0)).alias("repeats")))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns only."""
    counted = mixed(docs, **settings).groupBy(F.col("doc_id").alias("_id")).agg(
        F.sum("repeats").alias("_sum"), F.count("*").alias("_rows"))
    repeats = F.ceil(F.col("_sum") / F.col("_rows")).cast("int")  # rows that share an id are taken equally often
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_doc"))
    return (rows.join(counted, F.col("_doc").eqNullSafe(F.col("_id")))
            .select("_row", F.explode(F.array_repeat(F.lit(0), repeats))).select("_row.*"))


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes from every document, and its source's size and target."""
    mix = mixed(read_source(spark, source_dir, "documents").select("doc_id", "source", "text"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
