"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every contrail job relies on: adaptive execution re-plans joins and
# splits skewed partitions at run time, and dates are read in UTC.  Joins are
# broadcast only on sizes measured at run time: a static estimate taken from
# compressed file sizes can be far too small after aggregations and explodes.
# Explicit broadcasts of tables with a known bound are not affected.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Iterative jobs checkpoint every round; let Spark delete checkpoint files
    # of rounds that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "contrail",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


ROWS_PER_PART = 250_000
_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_PART_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def shuffle_parts(spark: SparkSession) -> int:
    """Into how many parts this session deals a shuffle before small ones are joined."""
    return int(spark.conf.get(_PARTS, None) or spark.conf.get("spark.sql.shuffle.partitions"))


def fit_shuffles(table: DataFrame) -> DataFrame:
    """``table``, after raising the session's number of shuffle parts to one for every ``ROWS_PER_PART`` rows.

    With a fixed number of parts, a task's share grows with the table until it
    no longer fits in memory and spills.  Adaptive execution joins parts again
    that turn out small, up to 8 MB unless the session names another size.
    """
    spark = table.sparkSession
    parts = table.count() // ROWS_PER_PART
    if parts > shuffle_parts(spark):
        spark.conf.set(_PARTS, parts)
        if not spark.conf.get(_PART_SIZE, None):
            spark.conf.set(_PART_SIZE, "8m")
    return table


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there and incremental jobs keep their
    progress there.  The folder must be on storage every executor can reach.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or _sc_checkpoint_dir(spark)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    if not _sc_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def _sc_checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.sparkContext._jsc.sc().getCheckpointDir().getOrElse(None) or None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a data file.

    Files whose name, or any folder below ``path``, starts with ``_`` or
    ``.`` are metadata or what a stopped write left behind; Spark's readers
    skip them too.
    """
    if not path_exists(spark, path):
        return False
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    store = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    depth = store.makeQualified(root).depth()
    files = store.listFiles(root, True)
    while files.hasNext():
        parts = files.next().getPath().toUri().getPath().split("/")[1 + depth :]
        if not any(part.startswith(("_", ".")) for part in parts):
            return True
    return False
