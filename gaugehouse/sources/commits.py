"""Commit log that tracks which directories and imported files make up a table's current snapshot.

Plain Parquet has no transactions, and overwriting a directory deletes it before the new rows are durable. Each
change is therefore written to its own directory, which becomes visible only once it has a commit marker:

    dim_station.parquet                                     externally imported rows, if any
    dim_station/commit=000001.overwrite..1f0c9a2e/          replaces all earlier data
    dim_station/commit=000002.amend..5d2e80b7/              replaces rows with matching keys
    fact_observation/commit=000001.append..77b0c1d4/observation_date=2024-01-30/
    fact_observation/commit=000002.replace..0be3a6f1/...    replaces selected date partitions

The marker of a rewrite (`overwrite` or `replace`) holds a manifest of the earlier data that is still live. So does
the marker of a `recap`, an append that checkpoints the log after many other appends. Reads start from the latest
manifest and do not replay older commits.
"""

import json
from collections.abc import Collection, Sequence
from contextlib import closing
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from gaugehouse.session import hadoop_path, list_paths

COMMIT_MARKER = "_COMMITTED"
REWRITE_KINDS = ("overwrite", "replace")
_MANIFEST_KINDS = (*REWRITE_KINDS, "recap")


class Commit(NamedTuple):
    """A single write. `label` identifies the unit of work that produced it, such as a micro-batch, or is empty."""

    number: int
    kind: str
    label: str
    path: str


class Manifest(NamedTuple):
    """The data still live after a rewrite: older `folders`, plus all imported rows that no rewrite has superseded.

    `taken_in` pairs imported file names with the epoch days replaced in them, or with None if fully replaced.
    """

    folders: Sequence[str] = ()
    taken_in: Sequence[tuple[list[str], list[int] | None]] = ()

    def replaced_days(self, files: Collection[str]) -> dict[str, frozenset[int]]:
        """Map each of the imported `files` to its replaced epoch days, omitting fully replaced files."""
        days_by_file = dict.fromkeys(files, frozenset())
        for file_names, days in self.taken_in:
            for file_name in days_by_file.keys() & file_names:
                if days is None:
                    del days_by_file[file_name]
                else:
                    days_by_file[file_name] |= frozenset(days)
        return days_by_file


class CommitLog:
    """A snapshot of the commits in a table's directories. Only `recent`, from the last manifest on, are inspected."""

    def __init__(self, spark: SparkSession, table_dirs: Sequence[str]):
        self.spark = spark
        self._begun = sorted(
            {
                _parse_commit(path)
                for table_dir in table_dirs
                for path in list_paths(spark, f"{table_dir}/commit=*")
            }
        )
        self.recent: list[Commit] = []
        for commit in filter(self._is_finished, reversed(self._begun)):
            self.recent.insert(0, commit)
            if commit.kind in _MANIFEST_KINDS:
                break

    @property
    def last_number(self) -> int:
        """The number of the latest completed commit, or 0 if there is none."""
        return self.recent[-1].number if self.recent else 0

    def finished(self, after: int = 0, label: str | None = None) -> list[Commit]:
        """Return completed commits numbered above `after`, oldest first, optionally filtered by `label`."""
        candidates = (
            commit
            for commit in self._begun
            if commit.number > after and label in (None, commit.label)
        )
        return list(filter(self._is_finished, candidates))

    def remainder(self) -> Manifest:
        """Read the manifest of live data that predates the `recent` commits."""
        if not self.recent or self.recent[0].kind not in _MANIFEST_KINDS:
            return Manifest()
        file_system, marker_path = hadoop_path(
            self.spark, f"{self.recent[0].path}/{COMMIT_MARKER}"
        )
        with closing(file_system.open(marker_path)) as stream:
            relative_paths, replaced_imports = json.loads(stream.readAllBytes())
        table_dir_by_commit = {
            name: table_dir
            for table_dir, _, name in (
                commit.path.rpartition("/") for commit in self._begun
            )
        }
        return Manifest(
            [
                f"{table_dir_by_commit[path.partition('/')[0]]}/{path}"
                for path in relative_paths
            ],
            replaced_imports,
        )

    def _is_finished(self, commit: Commit) -> bool:
        file_system, marker_path = hadoop_path(
            self.spark, f"{commit.path}/{COMMIT_MARKER}"
        )
        return file_system.exists(marker_path)


def write_commit_marker(spark: SparkSession, path: str, manifest: Manifest) -> None:
    """Commit a write by atomically creating its marker. Manifest paths are relative, so the table can be moved."""
    file_system, marker_path = hadoop_path(spark, f"{path}/{COMMIT_MARKER}")
    relative_paths = [folder[folder.rindex("commit=") :] for folder in manifest.folders]
    temp_path = marker_path.suffix(".draft")
    with closing(file_system.create(temp_path)) as stream:
        stream.write(json.dumps([relative_paths, manifest.taken_in]).encode())
    if not file_system.rename(temp_path, marker_path):
        raise OSError(f"The write to {path} could not be marked as finished.")


def to_epoch_day(day: object) -> int:
    """Convert a date or ISO date string to days since 1970-01-01. Supports years outside Python's date range."""
    return int(np.datetime64(str(day).lstrip("+"), "D").astype(int))


def day_of(folder: str) -> int | None:
    """Return the epoch day of a partition directory, or None for a commit's root directory."""
    column, _, value = folder.rpartition("/")[2].partition("=")
    return None if column == "commit" else to_epoch_day(value)


def _parse_commit(path: str) -> Commit:
    number, kind, label, _ = path.rpartition("commit=")[2].split(".")
    return Commit(int(number), kind, label, path)
