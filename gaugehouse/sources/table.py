"""Parquet tables with atomic writes, built on the commit folders described in `gaugehouse.sources.commits`.

Files are never modified or deleted, so a DataFrame is a stable snapshot and a job can overwrite its own input.
A table supports one writer at a time. There is no lock, but a writer fails if it detects a concurrent commit.

Dates are passed and returned as epoch days, because a valid reading may fall outside Python's supported year range.
"""

import logging
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import reduce
from itertools import accumulate, groupby
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from gaugehouse.operators.merge import latest_per_key
from gaugehouse.schemas import TableSpec
from gaugehouse.session import list_paths, materialize
from gaugehouse.sources.commits import (
    REWRITE_KINDS,
    Commit,
    CommitLog,
    Manifest,
    day_of,
    write_commit_marker,
)
from gaugehouse.sources.files import find_imports, list_imported_files, read_import

log = logging.getLogger(__name__)

# Maximum number of time ranges (about 40 bytes each) to broadcast when narrowing a lookup of existing keys.
MAX_BROADCAST_SPANS = 500_000

# Upserts since the last overwrite are merged on every read, so the table is compacted after this many.
MAX_AMENDMENTS = 16

# After this many writes, the next append lists all date partitions in its manifest, so reads can prune by date.
MAX_UNLISTED_WRITES = 16

SECONDS_PER_DAY = 86_400


class ConcurrentWriteError(RuntimeError):
    """Another writer modified the table after this one read it. Nothing was committed; rerun the job."""


class Table:
    """A table that is read from all `roots` combined and written to the last one.

    Each write returns the rows it stored, read back from storage. A write whose `label` is already committed is
    skipped and returns the rows of that commit, which makes replaying a micro-batch idempotent.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec, roots: Sequence[str]):
        self.spark = spark
        self.spec = spec
        self._homes = [f"{root}/{spec.name}" for root in roots]
        self.location = self._homes[-1]
        self._history_when_read: CommitLog | None = None
        self._imports_when_read: dict[str, DataFrame] | None = None

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        return self._history().finished()

    def exists(self) -> bool:
        """Return whether the table has been imported or written to, even if it is empty."""
        return bool(find_imports(self.spark, self._homes[0]) or self.last_commit())

    def read(
        self, dates: Collection[int] | None = None, *, with_files: bool = False
    ) -> DataFrame:
        """Read the current rows, optionally filtered to `dates`. `with_files` adds each row's file path and size."""
        history, self._imports_when_read = self._history(), self._imports()
        self._history_when_read = self._history_when_read or history
        if self.spec.must_exist and not self._imports_when_read and not history.recent:
            raise FileNotFoundError(f"There is no table at {self._homes[0]}")

        metadata_cols = (
            ["_metadata.file_path", "_metadata.file_size"] if with_files else []
        )
        manifest = history.remainder()
        dfs = list(self._imported_rows(manifest, metadata_cols))
        target_days = {None, *(dates or ())}
        folders = [
            folder
            for folder in _active_folders(history, manifest)
            if dates is None or day_of(folder) in target_days
        ]
        for base_path, paths in groupby(
            folders, lambda folder: folder.rpartition("/commit=")[0]
        ):
            dfs.append(self._scan(list(paths), base_path, metadata_cols))
        placeholder_cols = ["'' AS file_path", "0L AS file_size"] if with_files else []
        df = (
            reduce(DataFrame.union, dfs)
            if dfs
            else self.empty().selectExpr("*", *placeholder_cols)
        )
        df = self._amended(
            df,
            [commit for commit in history.recent if commit.kind == "amend"],
            metadata_cols,
        )
        return df if dates is None else self._only(df, dates)

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read a subset of the table that includes every existing row whose key appears in `df`.

        A few lagging stations can make a batch touch many date partitions. To avoid shuffling those partitions in
        full, they are filtered to each station's time range using a size-limited broadcast. If the ranges exceed
        the limit, the partitions with the most stations are read in full.
        """
        if not (self.spec.dated_by and self.exists()):
            return self.read()
        entity_col = self.spec.key[0]
        time_col = self.spec.dated_by
        time_ranges = materialize(
            df.where(F.isnotnull(time_col))
            .groupBy(
                F.col(entity_col).alias("_owner"), F.to_date(time_col).alias("_day")
            )
            .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
        )
        range_counts = dict(time_ranges.groupBy(F.unix_date("_day")).count().collect())
        sparse_dates, dense_dates = _split_dates_by_budget(
            range_counts, MAX_BROADCAST_SPANS
        )
        broadcast_ranges = F.broadcast(
            time_ranges.where(date_filter_sql("_day", sparse_dates))
        )
        in_range = F.expr(
            f"{entity_col} = _owner AND {self.spec.partition} = _day AND {time_col} BETWEEN _first AND _last"
        )
        filtered_df = self.read(sparse_dates).join(
            broadcast_ranges, in_range, "left_semi"
        )
        return filtered_df.union(self.read(dense_dates)) if dense_dates else filtered_df

    def written_by(self, job: str) -> DataFrame:
        """Read the rows committed to the write location under labels of the form `<job>_<batch>`."""
        commits = CommitLog(self.spark, [self.location]).finished()
        paths = [
            commit.path for commit in commits if commit.label.rpartition("_")[0] == job
        ]
        return self._scan(paths, self.location) if paths else self.empty()

    def written_under(
        self, label: str, beside: Sequence[StructField] = ()
    ) -> DataFrame | None:
        """Read the commit with `label`, including the extra fields in `beside`, or return None if there is none."""
        commits = self._history().finished(label=label) if label else []
        return (
            self._scan([commits[0].path], commits[0].path, beside=beside)
            if commits
            else None
        )

    def dates_of(self, df: DataFrame) -> list[int]:
        """Collect the distinct partition dates of `df`. The result is bounded by the date range, not the row count."""
        day = F.unix_date(F.to_date(self.spec.dated_by or self.spec.partition))
        return [
            row.day for row in df.select(day.alias("day")).dropna().distinct().collect()
        ]

    def last_commit(self) -> int:
        """Return the number of the latest completed commit, or 0 if there is none."""
        return self._history().last_number

    def dates_written_after(self, commit_number: int) -> set[int]:
        """Return the dates appended to or replaced by commits after `commit_number`."""
        return set(
            map(
                day_of,
                self._by_day(
                    [
                        commit.path
                        for commit in self._history().finished(after=commit_number)
                    ]
                ),
            )
        )

    def superseded(self) -> list[str]:
        """List the folders superseded by later commits, which new reads no longer use."""
        history = self._history()
        active = set(history.remainder().folders)
        obsolete = []
        for commit in sorted(set(history.finished()) - set(history.recent)):
            partition_paths = set(self._by_day([commit.path]))
            obsolete += (
                sorted(partition_paths - active)
                if partition_paths & active
                else [commit.path]
            )
        return obsolete

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        nulls = ", ".join(
            f"CAST(NULL AS {sql_type}) AS {name}"
            for name, sql_type in self.spec.columns.items()
        )
        return self.spark.sql(f"SELECT {nulls} WHERE false")

    def create_if_absent(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.overwrite(self.empty())

    def append(
        self, df: DataFrame, label: str = "", *, rebalance: bool = True
    ) -> DataFrame:
        """Append `df` without deduplicating. If `rebalance` is false, output files follow the input partitioning."""
        needs_manifest = (
            self.spec.partition and len(self._history().recent) >= MAX_UNLISTED_WRITES
        )
        return self._write(
            "recap" if needs_manifest else "append", df, label, rebalance
        )

    def append_missing(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append the rows whose key is not in the table yet. `df` must not contain duplicate keys."""
        return self.append(self.missing(df), label)

    def append_run(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append the results of one run, with the next commit number in the `run` column."""
        return self.append(df.withColumn("run", F.lit(self.last_commit() + 1)), label)

    def missing(self, df: DataFrame, source: DataFrame | None = None) -> DataFrame:
        """Return the rows of `df` with new keys. `source`, if given, has all its keys and is cheaper to compute."""
        return df.join(
            self.read_beside(df if source is None else source),
            list(self.spec.key),
            "left_anti",
        )

    def amend(self, df: DataFrame, label: str = "") -> None:
        """Upsert `df` by key into an unpartitioned table, writing only those rows unless compaction is due."""
        if (
            sum(commit.kind == "amend" for commit in self._history().recent)
            < MAX_AMENDMENTS
        ):
            self._write("amend", df, label)
        else:
            self.overwrite(
                self.read().join(df, list(self.spec.key), "left_anti").unionByName(df),
                label,
            )

    def overwrite(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with `df`. Files imported after the table was last read remain visible."""
        return self._write("overwrite", df, label)

    def replace_dates(
        self,
        df: DataFrame,
        label: str = "",
        rebalance: bool = True,
        extra_cols: Sequence[str] = (),
        *,
        emptied: Collection[int] = (),
    ) -> DataFrame:
        """Overwrite the date partitions present in `df`, and clear any others listed in `emptied`.

        `extra_cols` are stored in the files and included in the returned rows, but not in reads of the table.
        """
        return self._write("replace", df, label, rebalance, emptied, extra_cols)

    def _write(
        self,
        kind: str,
        df: DataFrame,
        label: str,
        rebalance: bool = True,
        emptied: Collection[int] = (),
        extra_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Write `df` to the next commit folder, then add the commit marker unless a concurrent write is detected."""
        history = self._history_when_read or self._history()
        imports = self._imports_when_read
        self._history_when_read = self._imports_when_read = None
        extra_fields = [df.schema[name] for name in extra_cols]
        if (committed_df := self.written_under(label, extra_fields)) is not None:
            return committed_df

        path = f"{self.location}/commit={history.last_number + 1:06d}.{kind}.{label}.{uuid4().hex[:8]}"
        if kind in REWRITE_KINDS and imports is None:
            imports = self._imports()
        self._write_files(self._shaped(df, extra_cols), path, rebalance)
        manifest = Manifest()
        if kind in REWRITE_KINDS:
            days = (
                {*emptied, *map(day_of, self._by_day([path]))}
                if kind == "replace"
                else None
            )
            manifest = self._remainder_after(history, imports, days)
        elif kind == "recap":
            previous = history.remainder()
            manifest = previous._replace(
                folders=list(self._by_day(_active_folders(history, previous)))
            )
        if self.last_commit() != history.last_number:
            raise ConcurrentWriteError(
                f"{self.location} has been changed by another writer."
            )
        write_commit_marker(self.spark, path, manifest)

        written_df = self._scan([path], path, beside=extra_fields)
        if log.isEnabledFor(logging.INFO):
            log.info("Wrote %d rows to %s", written_df.count(), path)
        if (
            self.spec.warning
            and log.isEnabledFor(logging.WARNING)
            and written_df.inputFiles()
            and not written_df.isEmpty()
        ):
            log.warning("%s: see %s", self.spec.warning, path)
        return written_df

    def _write_files(self, df: DataFrame, path: str, rebalance: bool) -> None:
        partition_cols = [self.spec.partition] if self.spec.partition else []
        if partition_cols and rebalance:
            # Rebalancing coalesces small date partitions into one task and splits large ones across many.
            df = df.hint("rebalance", *partition_cols)
        if sort_cols := [*partition_cols, *self.spec.key]:
            df = df.sortWithinPartitions(*sort_cols)
        df.write.partitionBy(partition_cols).parquet(path)

    def _remainder_after(
        self,
        history: CommitLog,
        imports: Mapping[str, DataFrame],
        days: set[int] | None,
    ) -> Manifest:
        """Build the manifest of the data retained after overwriting `days`, or the whole table if `days` is None."""
        files = sorted(
            name
            for path, df in imports.items()
            for name in list_imported_files(path, df)
        )
        if days is None:
            return Manifest([], [(files, None)])
        previous = history.remainder()
        retained = [
            folder
            for folder in self._by_day(_active_folders(history, previous))
            if day_of(folder) not in days
        ]
        matching = [
            entry
            for entry in previous.taken_in
            if entry[0] == files and entry[1] is not None
        ]
        others = [entry for entry in previous.taken_in if entry not in matching]
        return Manifest(
            retained,
            [
                *others,
                (files, sorted(days.union(*(replaced for _, replaced in matching)))),
            ],
        )

    def _by_day(self, folders: Sequence[str]) -> Iterator[str]:
        for folder in folders:
            yield from (
                list_paths(self.spark, f"{folder}/*=*")
                if day_of(folder) is None
                else [folder]
            )

    def _history(self) -> CommitLog:
        return CommitLog(self.spark, self._homes)

    def _imports(self) -> dict[str, DataFrame]:
        return {
            path: read_import(self.spark, self.spec, path)
            for path in find_imports(self.spark, self._homes[0])
        }

    def _imported_rows(
        self, manifest: Manifest, extra_cols: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Yield the imported rows that have not been superseded by a rewrite."""
        for path, imported_df in self._imports_when_read.items():
            if not manifest.taken_in:
                yield self._shaped(imported_df, extra_cols)
                continue
            files = list_imported_files(path, imported_df)
            files_by_replaced_days = defaultdict(list)
            for name, days in manifest.replaced_days(files).items():
                files_by_replaced_days[days].append(files[name])
            for days, group in files_by_replaced_days.items():
                df = (
                    imported_df
                    if len(group) == len(files)
                    else read_import(self.spark, self.spec, path, group)
                )
                yield self._shaped(df, extra_cols).where(
                    f"NOT {date_filter_sql(self.spec.partition, days)}"
                )

    def _amended(
        self, df: DataFrame, upserts: Sequence[Commit], extra_cols: Sequence[str]
    ) -> DataFrame:
        if not upserts:
            return df
        versions = [
            self._scan([path], path, [*extra_cols, f"{number} AS _version"])
            for number, _, _, path in upserts
        ]
        latest_df = (
            latest_per_key(
                reduce(DataFrame.union, versions), self.spec.key, ["_version"]
            )
            if versions[1:]
            else versions[0]
        )
        return df.join(latest_df, list(self.spec.key), "left_anti").unionByName(
            latest_df.drop("_version")
        )

    def _scan(
        self,
        paths: Sequence[str],
        base_path: str,
        extra_cols: Sequence[str] = (),
        beside: Sequence[StructField] = (),
    ) -> DataFrame:
        schema = ", ".join(
            [
                self.spec.ddl,
                *(f"{field.name} {field.dataType.simpleString()}" for field in beside),
            ]
        )
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*paths).selectExpr(
            *self.spec.columns, *(field.name for field in beside), *extra_cols
        )

    def _shaped(self, df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
        """Cast `df` to the table's schema, deriving the partition date from `spec.dated_by` if it is set."""
        source_cols = (
            {self.spec.partition: self.spec.dated_by} if self.spec.dated_by else {}
        )
        casts = [
            f"CAST({source_cols.get(name, name)} AS {sql_type}) AS {name}"
            for name, sql_type in self.spec.columns.items()
        ]
        return df.selectExpr(*casts, *extra_cols)

    def _only(self, df: DataFrame, dates: Collection[int]) -> DataFrame:
        """Filter `df` to `dates` using predicates that can be pushed down to the scan."""
        if dates and self.spec.dated_by:
            # Imported files are not partitioned by date, but a timestamp filter allows row group skipping.
            start, end = (
                f"timestamp_seconds({day * SECONDS_PER_DAY})"
                for day in (min(dates), max(dates) + 1)
            )
            df = df.where(
                f"{self.spec.dated_by} >= {start} AND {self.spec.dated_by} < {end}"
            )
        return df.where(date_filter_sql(self.spec.partition, dates))


def date_filter_sql(column: str, days: Collection[int]) -> str:
    """Build a SQL predicate that matches a date column against the given epoch days."""
    date_exprs = ", ".join(f"date_from_unix_date({day})" for day in sorted(days))
    return f"{column} IN ({date_exprs})" if days else "false"


def _active_folders(history: CommitLog, manifest: Manifest) -> list[str]:
    """List the folders that hold the table's base data, excluding upsert commits."""
    return [
        *manifest.folders,
        *(commit.path for commit in history.recent if commit.kind != "amend"),
    ]


def _split_dates_by_budget(
    costs: Mapping[int, int], budget: int
) -> tuple[list[int], list[int]]:
    """Split dates into the cheapest ones whose total cost fits within `budget`, and the rest."""
    dates = sorted(costs, key=lambda day: (costs[day], day))
    split_index = bisect_right(list(accumulate(costs[day] for day in dates)), budget)
    return dates[:split_index], dates[split_index:]
