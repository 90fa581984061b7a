"""Skew-tolerant window functions for time series where a few keys may have too many rows for one task.

A window partitioned by station sends all of a station's rows to one task. This module splits long series into
segments and runs the window within each one. State that crosses a segment boundary, such as the last value or a
running total, is carried over by a second window on one summary row per segment. Results match those of a
regular window. Short series are not split, so their only overhead is the row count.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugehouse.operators.ranks import values_at_ranks
from gaugehouse.schemas import EVENT_TIME
from gaugehouse.session import materialize, shuffle_partitions

SEGMENT_COLUMN = "_segment"

# Session config key and default for the row count above which a series is split.
MAX_ROWS_SETTING = "spark.gaugehouse.series.maxRows"
DEFAULT_MAX_ROWS = 100_000

# Segments are hashed to shuffle partitions, so using several per partition helps balance the load.
SEGMENTS_PER_PARTITION = 6

_AGGREGATES = {
    "sum": (F.sum, lambda carried, local: F.coalesce(carried + local, carried, local)),
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
}


@dataclass(frozen=True)
class Series:
    """A DataFrame viewed as one ordered series per key. Create it with `Series.of`, add columns, then read `rows`."""

    segmented: DataFrame
    key: str
    order: tuple[str, ...]
    is_cut: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str = "station_sk",
        order: Sequence[str] = (EVENT_TIME,),
    ) -> "Series":
        """Create a `Series`, running one aggregation to count rows per key and splitting long series into segments.

        Segments are ranges of `order` with roughly equal row counts, so bursts and simultaneous arrivals are also
        spread out. Spark samples to find range boundaries, so segments are materialized to keep later steps consistent.
        `order` must have no ties that affect the result. `key` must not be null.
        """
        spark = df.sparkSession
        max_rows = int(spark.conf.get(MAX_ROWS_SETTING, str(DEFAULT_MAX_ROWS)))
        skewed_keys = df.groupBy(key).count().where(f"count > {max_rows}")
        unsplit_df = df.withColumn(SEGMENT_COLUMN, F.lit(None).cast("int"))
        if skewed_keys.isEmpty():
            return cls(unsplit_df, key, tuple(order), False)
        skewed_keys = materialize(skewed_keys.toDF("_long_key", "count"))
        is_skewed = F.col(key) == F.col("_long_key")
        num_partitions = min(
            shuffle_partitions(spark),
            math.ceil(skewed_keys.agg(F.sum("count")).first()[0] / max_rows),
        )
        split_df = df.join(skewed_keys, is_skewed, "left_semi").repartitionByRange(
            SEGMENTS_PER_PARTITION * num_partitions, key, *order
        )
        split_df = materialize(
            split_df.withColumn(SEGMENT_COLUMN, F.spark_partition_id())
        )
        return cls(
            unsplit_df.join(skewed_keys, is_skewed, "left_anti").union(split_df),
            key,
            tuple(order),
            True,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding the internal segment column."""
        return self.segmented.drop(SEGMENT_COLUMN)

    def where(self, condition: Column | str) -> "Series":
        """Filter rows by `condition`. Later operations treat the remaining rows as consecutive."""
        return replace(self, segmented=self.segmented.where(condition))

    def with_columns(self, columns: Mapping[str, Column]) -> "Series":
        """Add columns that depend only on the current row."""
        return replace(self, segmented=self.segmented.withColumns(dict(columns)))

    def with_neighbours(
        self,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
    ) -> "Series":
        """Add `lag` (`previous`) and `lead` (`following`) columns. Each maps new column names to source columns.

        The first `order` column must not be null.
        """
        row_window, segment_window = self._windows()
        sort_key = (
            F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        )
        specs = [
            (name, source, F.lag, F.max_by) for name, source in (previous or {}).items()
        ]
        specs += [
            (name, source, F.lead, F.min_by)
            for name, source in (following or {}).items()
        ]
        local_exprs = {
            name: shift_fn(source).over(row_window)
            for name, source, shift_fn, _ in specs
        }
        if not self.is_cut:
            return replace(self, segmented=self.segmented.withColumns(local_exprs))
        boundary_flags = {
            f"_border_{name}": shift_fn(self.order[0]).over(row_window).isNull()
            for name, _, shift_fn, _ in specs
        }
        merged = self._stitch(
            local_exprs | boundary_flags,
            {
                name: shift_fn(agg_fn(source, sort_key)).over(segment_window)
                for name, source, shift_fn, agg_fn in specs
            },
            lambda name, carried: F.when(F.col(f"_border_{name}"), carried).otherwise(
                F.col(name)
            ),
        )
        return replace(self, segmented=merged.drop(*boundary_flags))

    def with_running(
        self,
        aggregate: str,
        values: Mapping[str, Column | str],
        *,
        inclusive: bool = True,
        backwards: bool = False,
    ) -> "Series":
        """Add the running 'sum', 'max' or 'min' of each value, ignoring nulls.

        The frame covers the preceding rows, or the following rows if `backwards`, plus the current row if `inclusive`.
        """
        agg_fn, combine_fn = _AGGREGATES[aggregate]
        row_window, segment_window = self._windows(backwards)
        row_window = row_window.rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        segment_window = segment_window.rowsBetween(Window.unboundedPreceding, -1)
        local_exprs = {
            name: agg_fn(value).over(row_window) for name, value in values.items()
        }
        if not self.is_cut:
            return replace(self, segmented=self.segmented.withColumns(local_exprs))
        merged = self._stitch(
            local_exprs,
            {
                name: agg_fn(agg_fn(value)).over(segment_window)
                for name, value in values.items()
            },
            lambda name, carried: combine_fn(carried, F.col(name)),
        )
        return replace(self, segmented=merged)

    def with_lower_median(self, name: str, value: str) -> "Series":
        """Add the lower median of an integer column over the whole series to every row, ignoring nulls.

        For split series, the median is computed from a histogram.
        """
        window = Window.partitionBy(*self._partition)
        local_median = (
            F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value})")
            .over(window)
            .cast("bigint")
        )
        df = self.segmented.withColumn(name, local_median)
        if self.is_cut:
            values = self.long_rows().where(F.isnotnull(value))
            medians = values_at_ranks(
                values, [self.key], value, F.lit(1), _median="(total + 1) div 2"
            )
            df = df.join(materialize(medians.drop("total")), self.key, "left")
            df = df.withColumn(name, F.coalesce("_median", name)).drop("_median")
        return replace(self, segmented=df)

    def long_rows(self) -> DataFrame:
        """Return the rows of split series, including their segment ids."""
        return self.segmented.where(F.isnotnull(SEGMENT_COLUMN))

    @property
    def _partition(self) -> list[str]:
        return [self.key, SEGMENT_COLUMN] if self.is_cut else [self.key]

    def _windows(self, backwards: bool = False) -> tuple[WindowSpec, WindowSpec]:
        """Return the window specs that order rows within a segment and segments within a series."""
        direction = F.desc if backwards else F.asc
        return (
            Window.partitionBy(*self._partition).orderBy(*map(direction, self.order)),
            Window.partitionBy(self.key).orderBy(direction(SEGMENT_COLUMN)),
        )

    def _stitch(
        self,
        local_exprs: dict[str, Column],
        carried_exprs: dict[str, Column],
        combine_fn: Callable[[str, Column], Column],
    ) -> DataFrame:
        """Combine each row's segment-local window results with the values carried over from other segments.

        The join keys match the window's partition columns, so the join does not reshuffle the rows.
        """
        aliases = {name: f"_carried_{name}" for name in carried_exprs}
        carried_df = (
            self.long_rows()
            .groupBy(self.key, SEGMENT_COLUMN)
            .agg(*(carried_exprs[n].alias(aliases[n]) for n in aliases))
        )
        return (
            self.segmented.withColumns(local_exprs)
            .join(carried_df, [self.key, SEGMENT_COLUMN], "left")
            .withColumns(
                {name: combine_fn(name, F.col(aliases[name])) for name in aliases}
            )
            .drop(*aliases.values())
        )
