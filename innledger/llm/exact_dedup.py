"""Exact deduplication with streaming state that never expires.

A stream of fingerprints updates one state entry per distinct text: its digest,
the document that stays (a stable identifier), where that document is stored,
and how many documents share it.  The state lives in RocksDB on the executors'
disks, with snapshots in the shared folder, so it may outgrow memory and a
later run with the same folder goes on where the last one stopped.  A digest
hit alone does not drop a document: the full normalised texts are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.llm.common import stored, text_or_empty, without_spaces
from innledger.sources.tables import read_source
from innledger.storage import path_exists, scratch_path

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # each state partition would otherwise reserve megabytes of disk for logs it hardly fills
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def normalised(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    text = text_or_empty()
    return docs.select("doc_id", F.length(text).alias("n_chars"), without_spaces(text).alias("plain"),
                       F.input_file_name().alias("location")).withColumn("digest", digest(F.col("plain")))


def _best() -> Column:
    return F.min(F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"),
                          "doc_id", "location"))


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    for k, v in STATE_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    """``digest, keep_id, location, group_size`` of every text that the state at ``state_path`` holds."""
    with _state_settings(spark):
        state = spark.read.format("statestore").load(state_path)
        value = [f.name for f in state.schema["value"].dataType.fields]
        return stored(state.select(
            F.col("key")["digest"].alias("digest"), F.col("value")[value[0]]["doc_id"].alias("keep_id"),
            F.col("value")[value[0]]["location"].alias("location"), F.col("value")[value[1]].alias("group_size")), "dedup-state")


def update_state(feed: DataFrame, state_path: str) -> DataFrame:
    """Add the fingerprints of the stream ``feed`` to the state and return it as a table.

    Of the documents that share a digest, the longest original text stays, then
    the smallest ``doc_id``.
    """
    seen = feed.groupBy("digest").agg(_best().alias("best"), F.count("*").alias("group_size"))
    with _state_settings(feed.sparkSession):
        (seen.writeStream.outputMode("update").format("noop").option("checkpointLocation", state_path)
         .trigger(availableNow=True).start().awaitTermination())
    return read_state(feed.sparkSession, state_path)


def earlier_hits(feed: DataFrame, state_path: str, digest: Callable[[Column], Column]) -> DataFrame | None:
    """The documents of earlier runs that stay for a digest of this run, with their texts, read from where the state locates them.

    Documents that did not come from files have no location, and are known by their digest alone.
    """
    spark = feed.sparkSession
    if not path_exists(spark, state_path):
        return None
    known = stored(read_state(spark, state_path).where("location <> ''").join(feed.select("digest"), "digest", "left_semi"), "dedup-earlier")
    files = [r["location"] for r in known.select("location").distinct().collect()]  # names of files, not documents
    if not files:
        return None
    texts = normalised(spark.read.parquet(*files).select("doc_id", "text"), digest)
    same = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("digest") == F.col("_digest"))
    return stored(texts.join(known.select("keep_id", F.col("digest").alias("_digest")), same, "left_semi").dropDuplicates(["doc_id", "digest"]), "dedup-earlier-texts")


def exact_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256, state_path: str | None = None) -> DataFrame:
    """Per document: ``doc_id, keep_id, group_size, kept, digest``.

    Texts are equal when they are identical without ASCII white space; a null
    text counts as empty, and empty texts are equal.  Rows that repeat a
    ``doc_id`` are members of their group like any other.  An empty table gives
    an empty result.  ``state_path`` continues the state of earlier runs: their
    documents may then stay for a text of this run, and are compared in full too.
    """
    spark = docs.sparkSession
    feed = stored(normalised(docs, digest).drop("plain"), "dedup-feed")
    folder, earlier = feed.inputFiles()[0].rpartition("/")[0], None
    if state_path:
        # a stream goes on only with the folder that it began with, so that one gains the fingerprints of every run
        earlier, folder = earlier_hits(feed, state_path, digest), state_path.rstrip("/") + "-feed"
        feed.write.mode("append").parquet(folder)
    stream = spark.readStream.schema(feed.schema).parquet(folder)
    state = update_state(stream, state_path or scratch_path(spark, "dedup-stream"))
    groups = feed.select("doc_id", "digest").join(state.drop("location"), "digest")
    clashes = _clashes(docs, groups, digest, earlier)
    if not clashes.isEmpty():
        groups = groups.join(clashes, "digest", "left_anti").unionByName(_grouped_by_text(docs, clashes, digest, earlier))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def _clashes(docs: DataFrame, groups: DataFrame, digest: Callable[[Column], Column], earlier: DataFrame | None) -> DataFrame:
    """Digests that different texts share, found by comparing the full texts of every group.

    All texts of a group are equal if the smallest equals the largest.
    """
    hits = groups.where("group_size > 1").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
    texts = normalised(docs, digest).select("doc_id", "digest", "plain")
    texts = texts.join(hits, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left_semi")
    if earlier is not None:
        texts = texts.unionByName(earlier.select("doc_id", "digest", "plain"))
    return stored(texts.groupBy("digest").agg(F.min("plain").alias("low"), F.max("plain").alias("high"))
                  .where("low <> high").select("digest"), "dedup-clashes")


def _grouped_by_text(docs: DataFrame, clashes: DataFrame, digest: Callable[[Column], Column], earlier: DataFrame | None) -> DataFrame:
    texts = normalised(docs, digest).join(clashes, "digest", "left_semi")
    members = texts if earlier is None else texts.unionByName(earlier)
    best = members.groupBy("digest", "plain").agg(_best()["doc_id"].alias("keep_id"), F.count("*").alias("group_size"))
    return texts.select("doc_id", "digest", "plain").join(best, ["digest", "plain"]).drop("plain")


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with their own columns; of rows with equal id and text, one stays."""
    groups = exact_groups(docs)
    dropped = groups.where("not kept").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
    taken = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_doc"),
                        sha256(without_spaces(text_or_empty())).alias("_sha"))
    taken = taken.join(dropped, F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_sha") == F.col("_digest")), "left_anti")
    if not groups.where("kept and group_size > 1").groupBy("doc_id", "digest").count().where("count > 1").isEmpty():
        taken = taken.dropDuplicates(["_doc", "_sha"])
    return taken.select("_row.*")


def find_exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the document that stays for its text."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    return exact_groups(docs).select("doc_id", "keep_id", "group_size", "kept",
                                     F.lower(F.hex("digest")).alias("text_sha256"))
