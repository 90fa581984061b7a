"""Compact the small files produced by frequent loads."""

import math
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.catalog import tables
from gaugehouse.functions.numbers import exact_sum
from gaugehouse.schemas import DATE, FACTS, EVENT_TIME, MEASUREMENTS, TableSpec
from gaugehouse.session import list_paths
from gaugehouse.sources.table import Table
from gaugehouse.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 << 20

# Each file is sorted by a single task, which needs about 110 bytes per row regardless of compression ratio.
MAX_ROWS_PER_FILE = 16_000_000


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite fragmented date partitions into files of about the target size, sorted by the table's key.

    A partition is fragmented if it spans multiple writes or still has rows in imported files. Files are replaced in
    one atomic commit, so an interrupted run leaves the table unchanged. Highly compressible data produces smaller
    files, capped at about `MAX_ROWS_PER_FILE` rows.
    """
    partition_stats = (
        table.read(with_files=True)
        .groupBy(table.spec.partition, "file_path", "file_size")
        .count()
        # An imported file can span multiple dates, so prorate its size by row count.
        .withColumn(
            "size",
            F.expr("file_size * (count / sum(count) OVER (PARTITION BY file_path))"),
        )
        .withColumn(
            "folder",
            F.regexp_extract("file_path", f"(.*/{table.spec.partition}=[^/]*)/", 1),
        )
        .groupBy(F.unix_date(table.spec.partition))
        .agg(
            F.expr("min(folder) < max(folder) OR min(folder) = '' AS fragmented"),
            F.greatest(
                F.sum("size") / target_file_bytes, F.sum("count") / MAX_ROWS_PER_FILE
            ).alias("files"),
        )
    )
    estimated_files_by_day = {
        day: num_files
        for day, _, num_files in partition_stats.where("fragmented").collect()
    }
    if not estimated_files_by_day:
        return
    # Write one file per small partition. Range-partition large ones by key so their files' key ranges do not overlap.
    large_partitions = {
        day: num_files
        for day, num_files in estimated_files_by_day.items()
        if num_files > 1
    }
    df = _read_partitioned_by_date(
        table, estimated_files_by_day.keys() - large_partitions
    )
    if large_partitions:
        num_ranges = math.ceil(sum(large_partitions.values()))
        df = df.union(
            table.read(large_partitions).repartitionByRange(
                num_ranges, table.spec.partition, *table.spec.key
            )
        )
    table.replace_dates(df, rebalance=False)


def _read_partitioned_by_date(table: Table, days: Collection[int]) -> DataFrame:
    """Read each given date into its own Spark partition. Hash partitioning could make one task sort several dates."""
    df = table.read(days)
    if not days:
        return df
    partition_id = F.expr(
        f"int(array_position(array({', '.join(map(str, days))}), unix_date({table.spec.partition}))) - 1"
    )
    return df.repartitionById(len(days), partition_id)


def daily_control_totals(facts: Table) -> DataFrame:
    """Return control totals and the file count per date. Compaction may change only the file count."""
    df = facts.read(with_files=True)
    station_daily_totals = df.groupBy(DATE, "station_sk").agg(
        F.count("*").alias("fact_rows"),
        F.min(EVENT_TIME).alias("first_at"),
        F.max(EVENT_TIME).alias("last_at"),
        *(exact_sum(name).alias(name) for name in MEASUREMENTS),
    )
    daily_totals = station_daily_totals.groupBy(DATE).agg(
        F.sum("fact_rows").alias("fact_rows"),
        F.count("station_sk").alias("stations"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *(
            F.sum(name).cast("decimal(20,2)").alias(f"{name}_sum")
            for name in MEASUREMENTS
        ),
    )
    # Count files separately so tasks do not hold a copy of each long file path per station.
    file_counts = df.groupBy(F.col(DATE).alias("_day")).agg(
        F.count_distinct("file_path").alias("data_files")
    )
    return daily_totals.join(file_counts, F.col(DATE).eqNullSafe(F.col("_day"))).drop(
        "_day"
    )


def compact_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the fact table and return daily control totals read back from the new files."""
    facts = Warehouse(spark, data_dir, output_dir).table(FACTS)
    compact(facts, target_file_bytes)
    return daily_control_totals(facts)


def compact_table(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str,
    output_dir: str | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the named table, such as a streaming sink, and return statistics for the resulting files."""
    table = Warehouse(spark, data_dir, output_dir).table(tables()[name])

    def get_file_stats() -> DataFrame:
        return (
            table.read(with_files=True)
            .groupBy("file_path", "file_size")
            .agg(F.count("*").alias("table_rows"))
        )

    if table.spec.partition:
        compact(table, target_file_bytes)
    elif total_bytes := get_file_stats().agg(F.sum("file_size")).first()[0]:
        table.overwrite(
            table.read().repartition(math.ceil(total_bytes / target_file_bytes))
        )
    return get_file_stats()


def superseded_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the directories superseded by later writes, across all tables.

    No job deletes stored data. These directories are safe to remove once all currently running jobs have finished
    and earlier table versions are no longer needed for rollback.
    """
    warehouse = Warehouse(spark, data_dir, data_dir)
    table_names = sorted(
        {
            path.split("/")[-2]
            for path in list_paths(spark, f"{warehouse.data_dir}/*/commit=*")
        }
    )
    records = [
        {"table_name": name, "folder": folder}
        for name in table_names
        for folder in warehouse.table(TableSpec(name, {})).superseded()
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            records, pa.schema({"table_name": "string", "folder": "string"})
        )
    )
