"""Load staged readings into the fact table by all-or-nothing batch append, late-data backfill or upsert.

A staged reading is valid if it has a non-null key, a known station and no out-of-range values. Readings are
deduplicated by key before the station dimension join, so heavily duplicated keys never reach a join.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.clock import DEFAULT_AS_OF
from gaugehouse.operators.constraints import (
    READING_RULES,
    first_broken,
    of_known_stations,
    unusable,
    within_domains,
)
from gaugehouse.operators.marks import window_start
from gaugehouse.operators.merge import (
    earliest_per_key,
    latest_per_key,
    merge_changes,
    upsert,
)
from gaugehouse.plans.ingest.observations import (
    marks_to_follow,
    recover_pending_watermarks,
)
from gaugehouse.schemas import (
    DATE,
    FACT_KEY,
    FACTS,
    EVENT_TIME,
    MEASUREMENTS,
    READING_COLUMNS,
    STAGED,
    STAGED_ORDER,
    STATIONS,
    TableSpec,
)
from gaugehouse.session import run_concurrently, materialize
from gaugehouse.sources.table import date_filter_sql
from gaugehouse.sources.warehouse import Warehouse

UNUSABLE_READINGS = TableSpec(
    "unusable_readings",
    {**STAGED.columns, "reason": "string"},
    key=STAGED.key,
    warning="Staged readings are unusable",
)
REJECTED_BATCHES = TableSpec(
    "refused_batches",
    {"station_sk": "bigint", "reason": "string", "staged_rows": "bigint"},
    warning="Batches of staged readings were refused",
)


def deduplicate_staged_readings(staged_df: DataFrame) -> DataFrame:
    """Drop staged readings that violate the fact table's domain constraints, then keep the earliest per key."""
    return earliest_per_key(within_domains(staged_df), FACT_KEY, STAGED_ORDER)


def quarantine_unusable_readings(
    warehouse: Warehouse, staged_df: DataFrame, label: str = ""
) -> None:
    """Append invalid readings and their rejection reasons to the quarantine table, skipping any already there."""
    warehouse.table(UNUSABLE_READINGS).append_missing(
        unusable(staged_df, warehouse.read(STATIONS)), label
    )


def append_station_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    returning: Sequence[str] = tuple(READING_COLUMNS),
) -> DataFrame:
    """Append staged readings all-or-nothing per station and return the `returning` columns of the inserted rows.

    Any null key, out-of-range value, unknown station or duplicate key (in staging or already stored) rejects the
    station's entire batch. Rejections are written to `refused_batches`. Watermarks are neither read nor updated.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    fact_table = warehouse.table(FACTS)
    # Scan staging once. A key eligible for append has exactly one record, so min() returns that record's values.
    per_key_df = materialize(
        warehouse.read(STAGED)
        .groupBy(*FACT_KEY, first_broken(READING_RULES).alias("broken_rule"))
        .agg(
            F.count_distinct("staged_id").alias("records"),
            *(F.min(name).alias(name) for name in MEASUREMENTS),
        )
    )
    violations_df = _count_constraint_violations(
        per_key_df, warehouse.read(STATIONS), fact_table.read_beside(per_key_df)
    )
    rejected_df = warehouse.table(REJECTED_BATCHES).overwrite(violations_df)
    accepted_df = per_key_df.where("broken_rule IS NULL").join(
        rejected_df, "station_sk", "left_anti"
    )
    return fact_table.append(accepted_df).select(*returning)


def _count_constraint_violations(
    per_key_df: DataFrame, stations_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Count the staged rows that violate a constraint, by station key and reason."""
    reasons_sql = f"""array(
        coalesce(broken_rule, IF(is_known, NULL, 'foreign_key:station_sk')),
        CASE WHEN is_stored THEN 'unique:already_stored'
             WHEN records > 1 AND station_sk IS NOT NULL AND {EVENT_TIME} IS NOT NULL THEN 'unique:staged_twice' END)"""
    return (
        per_key_df.join(
            existing_df.select(*FACT_KEY, F.lit(True).alias("is_stored")),
            list(FACT_KEY),
            "left",
        )
        .join(
            stations_df.select("station_sk", F.lit(True).alias("is_known")),
            "station_sk",
            "left",
        )
        .selectExpr(
            "station_sk", "records", f"explode(array_compact({reasons_sql})) AS reason"
        )
        .groupBy("station_sk", "reason")
        .agg(F.sum("records").alias("staged_rows"))
    )


def backfill_late_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Insert staged readings that predate their station's load window, which incremental loads never request.

    Keeps the earliest arrival for each missing key. Existing facts and watermarks are unchanged.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    fact_table = warehouse.table(FACTS)
    staged_df = warehouse.read(STAGED)
    valid_df = of_known_stations(
        deduplicate_staged_readings(staged_df), warehouse.read(STATIONS)
    )
    late_df = valid_df.where(F.col(EVENT_TIME) < window_start(as_of))
    missing_df, _ = run_concurrently(
        spark,
        lambda: materialize(fact_table.missing(late_df, source=staged_df)),
        lambda: quarantine_unusable_readings(warehouse, staged_df),
    )
    fact_table.append(missing_df)
    return missing_df.select(*READING_COLUMNS, "staged_id")


def merge_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    conflict_columns: Sequence[str] = FACT_KEY,
    update_columns: Sequence[str] = MEASUREMENTS,
) -> DataFrame:
    """Upsert the latest staged reading for each key, overwriting existing values even with nulls.

    Only date partitions with changes are rewritten, and watermarks advance to the latest inserted event times.
    Returns the full fact table after the merge, with each row's `action`: `inserted`, `updated` or `kept`.
    """
    if set(conflict_columns) != set(FACTS.key):
        raise ValueError(
            f"The conflict columns must be a unique key of the fact table, such as {FACTS.key}."
        )
    merge_key = list(conflict_columns)
    warehouse = Warehouse(spark, data_dir, output_dir)
    recover_pending_watermarks(warehouse)
    fact_table = warehouse.table(FACTS)
    staged_df = warehouse.read(STAGED)
    latest_df = of_known_stations(
        latest_per_key(within_domains(staged_df), merge_key, STAGED_ORDER),
        warehouse.read(STATIONS),
    )
    merged_df = upsert(
        fact_table.read_beside(staged_df).drop(DATE),
        latest_df,
        merge_key,
        update_columns,
    )
    changes_df, _ = run_concurrently(
        spark,
        lambda: materialize(merged_df.where("action <> 'kept'")),
        lambda: quarantine_unusable_readings(warehouse, staged_df),
    )

    changed_dates = fact_table.dates_of(changes_df)
    unchanged_df = (
        fact_table.read()
        .where(f"NOT {date_filter_sql(DATE, changed_dates)}")
        .withColumn("action", F.lit("kept"))
    )
    updated_df = merge_changes(
        fact_table.read(changed_dates),
        changes_df.withColumn(DATE, F.to_date(EVENT_TIME)),
        [DATE, *FACTS.key],
    )
    with marks_to_follow(warehouse, changes_df.where("action = 'inserted'")):
        # Skip rebalancing because the rows are already range-partitioned. Read the `action` column back with them.
        rewritten_df = fact_table.replace_dates(updated_df, "", False, ["action"])
    return rewritten_df.unionByName(unchanged_df).select(*READING_COLUMNS, "action")
