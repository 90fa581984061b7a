"""Shared DataFrame utilities for reading, sorting, sampling and materializing intermediate results."""

from collections.abc import Callable
from contextvars import copy_context
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.session import configure, materialize, temporary_results

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Lower Spark's 64 MB default, since several copies of each Arrow batch sent to Python are held off-heap.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 4 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's Spark config and, unless already set, an Arrow batch size suited to long texts."""
    spark.conf.set(
        BATCH_BYTES_SETTING,
        spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)),
    )
    return configure(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return prepare(spark).read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def valid_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8, which crawled text may contain, replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, so other input columns cannot collide with an operator's internal columns."""
    prepare(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), valid_utf8_text())


def sort_deterministically(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text`, `text_hash` and `row_id`, sorted within partitions without a shuffle.

    This ensures that a task retried after executor loss sees the same batches and row ids. A row id is the
    partition index times 2**33, plus the row's position in the partition.
    """
    hashed_df = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    return hashed_df.sortWithinPartitions("doc_id", "text_hash").withColumn(
        "row_id", F.monotonically_increasing_id()
    )


def bounded_sample(rows: DataFrame, key: str, limit: int) -> pa.Table:
    """Collect up to `limit` rows for model fitting, sampled deterministically by the hash of `key`."""
    normalised_hash = F.xxhash64(key) / 2.0**64 + 0.5
    fraction = 2 * limit / max(rows.count(), 1)
    return (
        rows.where(normalised_hash <= fraction)
        .orderBy(normalised_hash, *rows.columns)
        .limit(limit)
        .toArrow()
    )


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded_ids` on `doc_id`, preserving all columns.

    The id set grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return docs.join(
        excluded_ids.hint("shuffle_hash"),
        docs["doc_id"] == excluded_ids["doc_id"],
        "left_anti",
    )


def store(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage, read it back, and clean up its upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def keeps_only_its_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its output and clean up its intermediate results."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with temporary_results(rows.sparkSession):
            return outer_context.run(store, step(rows, *args, **kwargs))

    return wrapper
