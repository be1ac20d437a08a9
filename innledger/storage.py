"""Where the warehouse keeps its tables, and how tables are written and read.

Every table lives under a warehouse root folder.  By default the root is a
``innledger`` folder inside the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach; a caller may pass
its own root instead.  Tables are plain Parquet folders:

* ``write_table``   replaces a whole table (optionally clustered by keys);
* ``replace_partition`` / ``replace_partitions`` replace periods of a
  period-partitioned table, so reloading a period is idempotent;
* ``VersionedTable`` keeps each full rewrite (for example a new SCD2 history)
  in its own folder and reads the newest complete one, so the previous version
  stays readable while the next one is written.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WAREHOUSE_FOLDER = "innledger"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, or an error if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and spark.sparkContext.master.startswith("local"):
        # a single-machine session may use a fresh scratch folder; a cluster must name a shared one
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all "
            "executors or pass an explicit warehouse root"
        )
    return root.rstrip("/")


def warehouse_root(spark: SparkSession, root: str | None = None) -> str:
    """Root folder of the warehouse tables."""
    if root:
        return root.rstrip("/")
    return f"{checkpoint_root(spark)}/{WAREHOUSE_FOLDER}"


def table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{warehouse_root(spark, root)}/{name}"


def scratch_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh folder for one run's intermediate output."""
    return f"{warehouse_root(spark, root)}/_runs/{name}/{uuid.uuid4().hex}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def write_table(
    df: DataFrame,
    path: str,
    *,
    sort_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    finished: bool = True,
    options: Mapping[str, object] | None = None,
) -> None:
    """Write ``df`` as a Parquet table; without the ``_SUCCESS`` marker unless ``finished``.

    ``sort_by`` range-partitions and sorts the rows by the keys, so each file
    covers a narrow key range and Parquet min/max statistics let later scans
    skip files (the table's clustering key).  Long repeats, as where many
    properties share their features, take next to no room with zstd.
    ``options`` are further settings of the Parquet writer.
    """
    out = df
    if sort_by:
        out = out.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    writer = (out.write.mode(mode).option("compression", "zstd")
              .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", finished).options(**(options or {})))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(df: DataFrame, path: str, **kwargs) -> DataFrame:
    """Write ``df`` and return the written table, which cuts the lineage."""
    write_table(df, path, **kwargs)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Cuts the lineage, so a lost executor costs a re-read instead of a
    recomputation, and pins values that depend on the physical layout.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _partition_value(value) -> str:
    if isinstance(value, _dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, _dt.date):
        return value.isoformat()
    return str(value)


def replace_partition(df: DataFrame, table: str, column: str, value) -> None:
    """Replace one partition ``column=value`` of ``table`` with ``df``'s rows.

    The partition folder is overwritten as a whole, so an empty batch leaves
    the period empty instead of keeping the old rows.  Other partitions are
    not touched.
    """
    part = f"{table}/{column}={_partition_value(value)}"
    df.drop(column).write.mode("overwrite").parquet(part)


def spread_by(df: DataFrame, column: str, within: str | None = None) -> DataFrame:
    """Range-partition rows by ``column`` (then ``within``) before a partitioned write.

    Range boundaries are sampled, so a period holding a large share of the
    rows is split over several tasks instead of landing in one, while each
    task still writes few files.
    """
    keys = [column] + ([within] if within else [])
    return df.repartitionByRange(*keys)


def replace_partitions(df: DataFrame, table: str, column: str, within: str | None = "record_hash") -> None:
    """Replace every partition present in ``df`` (dynamic partition overwrite)."""
    (
        spread_by(df, column, within if within in df.columns else None)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(table)
    )


def read_partitioned(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Read a period-partitioned table with a declared schema (empty if missing)."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(table).select(
        *schema.fieldNames()
    )


def ensure_table(spark: SparkSession, table: str, schema: StructType, partition_by: str | None = None) -> None:
    """Create an empty typed table if it does not exist; keep existing data."""
    if path_exists(spark, table):
        return
    empty = spark.createDataFrame([], schema)
    if partition_by:
        # an empty partitioned write only leaves the table folder behind
        empty.drop(partition_by).limit(0).write.mode("overwrite").parquet(f"{table}/_empty")
        return
    empty.write.mode("overwrite").parquet(table)


class VersionedTable:
    """A table whose every full rewrite goes to a new folder.

    Readers always see the newest version that finished writing and passed its
    check (it has a ``_SUCCESS`` marker), so a rewrite that fails half-way or is
    rejected never hides the previous version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[str]:
        done = []
        for name in list_dirs(self.spark, self.path):
            if name.startswith("v=") and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                done.append(name)
        return sorted(done)

    def latest(self) -> str | None:
        v = self.versions()
        return f"{self.path}/{v[-1]}" if v else None

    def read(self, schema: StructType | None = None) -> DataFrame | None:
        p = self.latest()
        if p is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(p)

    def write(self, df: DataFrame, **kwargs) -> DataFrame:
        return self.spark.read.parquet(self.write_version(df, **kwargs))

    def write_version(self, df: DataFrame, check: Callable[[DataFrame], None] | None = None, **kwargs) -> str:
        """Write ``df`` as a new version and return its folder.

        ``check`` gets the written table and raises to reject it; the version
        becomes the latest only after that.
        """
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        target = f"{self.path}/v={stamp}-{uuid.uuid4().hex[:8]}"
        write_table(df, target, finished=False, **kwargs)
        if check is not None:
            check(self.spark.read.parquet(target))
        fs, marker = _hadoop_fs(self.spark, f"{target}/_SUCCESS")
        fs.create(marker).close()
        return target


def single_value(df: DataFrame):
    """First column of the first row of a one-row aggregate."""
    row = df.first()
    return None if row is None else row[0]


def max_value(df: DataFrame, column: str):
    return single_value(df.agg(F.max(column)))
