"""Set-based merge operations: deduplication, upserts, partial updates and surrogate key assignment."""

import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of hash buckets in which surrogate keys are generated independently.
NUM_KEY_BUCKETS = 1024

# Approximate number of rows each task sorts when merging changes into stored rows.
ROWS_PER_RANGE = 2_000_000


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the entire last row per key by `order`. Each task deduplicates locally before the shuffle."""
    return _deduplicate_by_key(F.max_by, df, key, order)


def earliest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the entire first row per key by `order`. Each task deduplicates locally before the shuffle."""
    return _deduplicate_by_key(F.min_by, df, key, order)


def _deduplicate_by_key(
    agg_fn: Callable, df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in key]
    return (
        df.groupBy(*key)
        .agg(agg_fn(F.struct(*value_columns), F.struct(*order)).alias("row"))
        .select(*key, "row.*")
    )


def any_column_differs(columns: Iterable[str], prefix: str) -> Column:
    """Check whether any column differs from its counterpart prefixed with `prefix`, using null-safe comparison."""
    return F.expr(
        " OR ".join(f"{name} IS DISTINCT FROM {prefix}{name}" for name in columns)
        or "false"
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    conflict_columns: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Upsert `source` into `target`, recording each row's outcome in `action`: inserted, updated or kept.

    For rows that match on the conflict columns, only the update columns are overwritten, including with nulls.
    Unmatched source rows are inserted, with null for any missing columns. `source` must not contain duplicate keys.
    """
    shared_columns = [name for name in source.columns if name in target.columns]
    joined = target.withColumn("_stored", F.lit(True)).join(
        source.select(*conflict_columns, F.struct(*shared_columns).alias("_new")),
        list(conflict_columns),
        "full",
    )

    def build_merge_expr(name: str) -> str:
        if name in conflict_columns or name not in shared_columns:
            return name
        use_source = "_new IS NOT NULL" if name in update_columns else "_stored IS NULL"
        return f"IF({use_source}, _new.{name}, {name}) AS {name}"

    action = (
        F.when(F.isnull("_stored"), "inserted")
        .when(
            F.isnotnull("_new") & any_column_differs(update_columns, "_new."), "updated"
        )
        .otherwise("kept")
    )
    return joined.withColumn("action", action).selectExpr(
        *map(build_merge_expr, target.columns), "action"
    )


def merge_changes(
    stored: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return `changes`, which must have an `action`, plus the stored rows for all other keys with action `kept`.

    Rows are shuffled once, into range partitions on the key that can be written directly. A join would
    hash-partition them and require a second shuffle to restore the ranges.
    """
    combined = stored.withColumn("action", F.lit("kept")).unionByName(changes)
    partitioned = combined.repartitionByRange(
        max(math.ceil(combined.count() / ROWS_PER_RANGE), 1), *key
    )
    is_change = F.col("action") != "kept"
    is_current = is_change == F.max(is_change).over(Window.partitionBy(*key))
    return (
        partitioned.withColumn("_current", is_current)
        .where("_current")
        .drop("_current")
    )


def apply_updates(
    target: DataFrame,
    updates: DataFrame,
    join_keys: Sequence[str],
    updatable_columns: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Apply partial updates to `target`, recording the number applied to each row in `updates_applied`.

    An update writes the updatable columns listed in its `set_fields` array, including nulls, to every row that
    matches on `join_keys` (null-safe). No rows are inserted. Sequential updates are last-write-wins for each
    field, so they are first reduced to one patch per key.
    """
    order_sql = ", ".join(order)
    last_writes = [
        F.expr(
            f"max_by(struct({name}), IF(array_contains(set_fields, '{name}'), struct({order_sql}), NULL))"
        ).alias(f"_last_{name}")
        for name in updatable_columns
    ]
    patches = (
        updates.where(F.arrays_overlap("set_fields", F.lit(list(updatable_columns))))
        .groupBy(*(F.col(name).alias(f"_key_{name}") for name in join_keys))
        .agg(F.count("*").alias("_updates"), *last_writes)
    )
    join_condition = F.expr(
        " AND ".join(f"{name} <=> _key_{name}" for name in join_keys)
    )
    patched_columns = [
        (
            f"IF(_last_{name} IS NULL, {name}, _last_{name}.{name}) AS {name}"
            if name in updatable_columns
            else name
        )
        for name in target.columns
    ]
    return target.join(patches, join_condition, "left").selectExpr(
        *patched_columns, "coalesce(_updates, 0) AS updates_applied"
    )


def assign_surrogate_keys(
    df: DataFrame, key: str, natural_key: str, above: int
) -> DataFrame:
    """Assign a unique surrogate key greater than `above` to every row whose `key` is null.

    Rows are bucketed by a hash of their unique `natural_key`, and the buckets generate interleaved sequences. This
    avoids numbering all rows in one task and is deterministic across task retries. Keys may have gaps.
    """
    bucket = F.pmod(F.xxhash64(natural_key), F.lit(NUM_KEY_BUCKETS))
    row_index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(F.isnotnull(key), natural_key))
        .cast("bigint")
        - 1
    )
    return df.withColumn(
        key, F.coalesce(key, row_index * NUM_KEY_BUCKETS + bucket + (above + 1))
    )
