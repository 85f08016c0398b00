"""Spark session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# settings every job relies on: adaptive execution (runtime broadcast decisions from measured
# sizes, skew splitting, partition coalescing) and runtime bloom filters on big scans
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # static broadcasts only for sides estimated under 10 MB (scans of small tables); larger
    # sides are broadcast by adaptive execution only after their size is measured. The one
    # join whose estimate is unreliable (the exploded window side) decides by a row count.
    "spark.sql.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # joins of two sides hash-partitioned on a common key prefix (the event id) need no
    # further shuffle
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.legacy.javaCharsets": "true",
}
# settings that only count when the session starts
START_CONF = {
    # checkpoints go when nothing refers to them any more
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "slowlink",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or get a session with the job settings.

    ``checkpoint_dir`` is used only when the cluster has not named ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in (JOB_CONF | START_CONF).items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str | None:
    """Return the shared checkpoint folder, setting ``fallback`` only when none is configured."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    if fallback:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        return fallback
    return None


def shared_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the cluster's shared ``spark.checkpoint.dir``.

    With ``fresh=True`` a new unique sub-folder is returned, so no run ever reuses or removes
    another run's files.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
        # a single-machine session without a configured folder gets a private one
        base = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="slowlink-"))
    path = os.path.join(base, "slowlink", *parts)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for small intermediates read several times.

    With a shared ``spark.checkpoint.dir`` the rows are checkpointed there (reliable: a lost
    executor does not lose them); without one they are persisted in memory and disk.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.checkpoint.dir", None):
        ensure_checkpoint_dir(spark)
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def materialize_clustered(df: DataFrame, keys: list[str] | tuple[str, ...],
                          buckets: int | None = None) -> DataFrame:
    """Write ``df`` once as a table bucketed by ``keys`` in the shared folder and read it back.

    The table cuts the lineage like a checkpoint (a lost executor loses nothing written), and,
    unlike a checkpoint under adaptive execution, it keeps its hash partitioning: every later
    grouping, window or join whose key starts with ``keys`` reads the buckets in place, with no
    further shuffle, however many branches of a plan read the table. Each bucket is one file,
    since the rows are shuffled into their buckets before the write. ``buckets`` defaults to
    the session's shuffle partition count.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"slowlink_{uuid.uuid4().hex}"
    path = shared_dir(spark, "tables", name)
    (df.repartition(n, *keys).write.bucketBy(n, *keys).option("path", path)
     .mode("errorifexists").saveAsTable(name))
    table = spark.table(name)
    # the catalog entry has served once the table is resolved; its files stay for the readers
    spark.sql(f"DROP TABLE {name}")
    if _work_tables.get() is not None:
        _work_tables.get().append(path)
    return table


_work_tables: ContextVar[list[str] | None] = ContextVar("work_tables", default=None)


@contextmanager
def work_tables_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`materialize_clustered` writes inside, at the end.

    For jobs whose results are written: nothing read later may depend on these tables.
    """
    outer = _work_tables.set([])
    try:
        yield
    finally:
        paths = _work_tables.get() or []
        _work_tables.reset(outer)
        for path in paths:
            place = spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


# text encodings Spark's CSV source accepts without the legacy Java charset setting
STANDARD_CHARSETS = {"iso-8859-1", "us-ascii", "utf-16", "utf-16be", "utf-16le", "utf-32",
                     "utf-8"}


def allow_charset(spark: SparkSession, encoding: str) -> None:
    """Let the CSV source read or write ``encoding``: Korean encodings (EUC-KR, cp949 as
    ``x-windows-949``) need ``spark.sql.legacy.javaCharsets``, a run-time setting."""
    if encoding.lower() not in STANDARD_CHARSETS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
