"""Spark session configuration and shared scratch storage for intermediate results."""

import re
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

import gaugehouse

# Static settings that can only be set at application startup. The jobs do not require them.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A load generates more classes than the default cache holds, so a stream would recompile them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Runtime settings that the jobs require and apply to any session they receive.
SETTINGS = {
    # Day and week boundaries are in UTC, regardless of the cluster's time zone.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key. By default the whole document would fail to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The default encoding has no usable statistics, so timestamp filters could not prune row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Joins on the station key must split skewed partitions, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Directories created by `materialize` inside the current `temporary_results` block, if any.
_scoped_resources: ContextVar[list[str]] = ContextVar("made_in_block")


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs. `settings` override the startup settings."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_SETTINGS | dict(settings or {})
    )
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required runtime settings to an existing session."""
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    # Pickle the few Python worker functions by value, so the package need not be installed on executors.
    cloudpickle.register_pickle_by_value(gaugehouse)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path, not used before, under the shared folder that `spark.checkpoint.dir` names."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugehouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid4().hex}"


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories matching a glob pattern, on any file system that Spark can read."""
    file_system, path = hadoop_path(spark, pattern)
    if not (statuses := file_system.globStatus(path)):
        return []
    # Fetch all paths as one string, because a JVM round trip takes longer than listing a path.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    return re.split(f",(?={re.escape(joined_paths.partition(':')[0])}:/)", joined_paths)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, optionally in another session.

    The result is computed once, survives executor loss, and lets Spark plan joins using its actual size. The new
    directory is deleted when the enclosing `temporary_results` block exits, or otherwise when the application does.
    """
    spark = spark or rows.sparkSession
    scratch_dir = new_scratch_path(spark, "intermediate")
    rows.write.parquet(scratch_dir)
    file_system, path = hadoop_path(spark, scratch_dir)
    file_system.deleteOnExit(path)
    _scoped_resources.get([]).append(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Delete results materialized inside the block on exit, so a long-running stream does not fill the disk."""
    scratch_dirs = []
    token = _scoped_resources.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_resources.reset(token)
        for scratch_dir in scratch_dirs:
            file_system, path = hadoop_path(spark, scratch_dir)
            file_system.cancelDeleteOnExit(path)
            file_system.delete(path, True)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has fewer than two splits per core. Larger scans are not shuffled.

    Documents compress so well that a single row group, which is not splittable, can take minutes to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < 2 * parallelism
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results. All finish before any error is raised."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
