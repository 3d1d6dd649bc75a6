"""Session-level helpers: checkpoint location, materialisation, positions."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def ship_python_helpers() -> None:
    """Let executors run this package's Python helpers without installing it.

    The modules whose functions run inside Arrow batches are pickled by
    value, so a cluster whose workers lack the package still runs them.
    Shipping the package with ``--py-files`` works as well.
    """
    from pyspark import cloudpickle

    import fundlens.functions.pages as pages
    import fundlens.functions.values as values

    for module in (pages, values):
        cloudpickle.register_pickle_by_value(module)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any.

    A session that runs on this machine alone and names none gets a new
    temporary folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fundlens-"))
        return spark.sparkContext.getCheckpointDir()
    return None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name for job outputs when the caller names none.

    It lives under the session's checkpoint folder, which all machines share.
    """
    base = checkpoint_dir(spark)
    if not base:
        raise ValueError("no output folder given and spark.checkpoint.dir is not set")
    return f"{base.rstrip('/')}/fundlens-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With a checkpoint folder configured the rows are written there (reliable
    checkpoint, survives executor loss).  Without one the rows are persisted
    in memory and disk, which Spark recomputes from lineage if lost.
    """
    if checkpoint_dir(df.sparkSession) is not None:
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder in the shared scratch space and read back.

    Compressed Parquet costs less disk than a checkpoint, survives lost
    executors, and readers take only the columns they need.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever file system the path names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def with_position(
    df: DataFrame, order: list[Column], name: str = "pos", within: list[str] | None = None, kind: str = "int"
) -> DataFrame:
    """Add a 1-based ``name`` column of type ``kind`` numbering rows in ``order``.

    With ``within`` (non-null columns) the numbering restarts per group.
    Distributed: a range-partitioned sort, then per-partition counts (one row
    per partition and group) turned into offsets.  There is no window over the
    data itself, so no single task ever holds a whole group.  ``order`` must
    be a total order for the numbering to be deterministic.
    """
    within = within or []
    ranked = (
        df.orderBy(*[F.col(c).asc_nulls_last() for c in within], *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    ranked = materialize(ranked)
    sizes = ranked.groupBy("_part", *within).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")
    )
    before = (
        Window.partitionBy(*within)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.select(
        "_part", *within, "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
    )
    # One row per (partition, group): bounded by partitions times groups.
    out = ranked.join(F.broadcast(offsets), ["_part", *within])
    out = out.withColumn(
        name, (F.col("_off") + F.col("_mono") - F.col("_first") + 1).cast(kind)
    )
    return out.drop("_part", "_mono", "_first", "_off").sortWithinPartitions(*within, name)


def run_date(col: Column) -> Column:
    """Date part of a run id such as ``2026-11-09T21:02:11.504338``."""
    return F.to_date(F.substring(col, 1, 10))
