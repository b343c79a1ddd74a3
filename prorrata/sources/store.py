"""A versioned dataset store with atomic commits across datasets.

Overwriting Parquet in place destroys the old table before the new one is complete. Instead, every
write goes to a new ``<folder>/<dataset>/<version>``, and is committed by a numbered manifest
(receipt) under ``_published`` that lists each dataset's directories. The latest manifest defines
the current state, so a job that fails before committing makes no visible changes. Nothing is ever
deleted; cleaning up old versions is left to the store's owner.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from prorrata.session import run_concurrently
from prorrata.sources import filesystem
from prorrata.sources.scratch import empty_table

Tables = Mapping[str, DataFrame]
Exports = Mapping[str, Callable[[str], object]]

# Number of similarly sized directories that compaction merges into one.
MERGED_AT_ONCE = 8


@dataclass(frozen=True)
class PartialOverwrite:
    """Rows that replace the given `paths` of a dataset, leaving its other directories unchanged.

    If `split_by` is set, the rows are partitioned by that column into ``COLUMN=VALUE`` directories.
    """

    rows: DataFrame
    paths: Sequence[str] = ()
    split_by: str | None = None


class Store:
    """A snapshot of a directory's datasets, taken on open and updated by this instance's commits.

    Only one job may write to a directory at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._lock = Lock()
        self._coming_notes: dict[str, dict] = {}
        self.writes = self._count_receipts()
        self._state = (
            self._receipt(self.writes) if self.writes else {"datasets": {}, "notes": {}}
        )

    def __contains__(self, dataset: str) -> bool:
        return dataset in self._state["datasets"]

    @property
    def labels(self) -> list[str]:
        """The labels of all commits, oldest first. Reads every manifest."""
        return [self._receipt(number)["label"] for number in range(1, self.writes + 1)]

    def note(self, key: str) -> object:
        """Return the latest committed metadata value for `key`, or None."""
        return self._state["notes"].get(key)

    def note_with(self, label: str, key: str, value: object) -> None:
        """Stage a small metadata value for this store's next commit with the given label."""
        self._coming_notes.setdefault(label, {})[key] = value

    def paths(self, dataset: str) -> list[str]:
        """Return the dataset's current directories, oldest first."""
        if dataset not in self:
            raise KeyError(f"{self.folder} has no dataset {dataset!r}")
        return [f"{self.folder}/{part}" for part in self._parts(dataset)]

    def read(self, dataset: str, or_empty: StructType | str | None = None) -> DataFrame:
        """Read a table. If an `or_empty` schema is given, a missing table is read as empty."""
        if or_empty is not None and dataset not in self:
            return empty_table(self.spark, or_empty)
        return self.read_paths(dataset, self.paths(dataset))

    def read_paths(self, dataset: str, paths: Sequence[str]) -> DataFrame:
        """Read the given directories of a table."""
        schema = StructType.fromJson(self._state["datasets"][dataset]["schema"])
        reader = self.spark.read.schema(schema)
        return reader.parquet(*paths) if paths else empty_table(self.spark, schema)

    def save(self, dataset: str, rows: DataFrame) -> DataFrame:
        """Overwrite a single table and read it back."""
        self.publish(dataset, replace={dataset: rows})
        return self.read(dataset)

    def publish(
        self,
        label: str,
        replace: Tables | None = None,
        append: Tables | None = None,
        export: Exports | None = None,
        rewrite: Mapping[str, PartialOverwrite] | None = None,
    ) -> None:
        """Write datasets concurrently, then commit them atomically.

        `replace` and `append` take tables. `export` takes functions that write any other format
        to a given path; each export replaces its previous version.
        """
        changes = {name: PartialOverwrite(df) for name, df in (append or {}).items()}
        for name, df in (replace or {}).items():
            changes[name] = PartialOverwrite(
                df, self.paths(name) if name in self else ()
            )
        changes.update(rewrite or {})
        version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        writers = {
            name: partial(self._write, name, version, x) for name, x in changes.items()
        }
        for name, write_fn in (export or {}).items():
            writers[name] = partial(self._export, f"{name}/{version}", write_fn)
        entries = dict(zip(writers, run_concurrently(self.spark, writers.values())))
        with self._lock:
            state = {
                "label": label,
                "datasets": self._state["datasets"] | entries,
                "notes": self._state["notes"] | self._coming_notes.pop(label, {}),
            }
            manifest_path = self._receipt_file(self.writes + 1)
            filesystem.create_text(self.spark, manifest_path, json.dumps(state))
            self._state, self.writes = state, self.writes + 1

    def compact(self, dataset: str, sort_by: Sequence[str] = ()) -> None:
        """Merge a table's latest `MERGED_AT_ONCE` directories while their write counts match.

        Directory count and write amplification both grow logarithmically with the number of writes.
        """
        while True:
            write_counts = [*self._parts(dataset).values()][-MERGED_AT_ONCE:]
            if len(write_counts) < MERGED_AT_ONCE or write_counts[0] > write_counts[-1]:
                return
            paths = self.paths(dataset)[-MERGED_AT_ONCE:]
            df = self.read_paths(dataset, paths)
            overwrite = PartialOverwrite(df.orderBy(*sort_by) if sort_by else df, paths)
            self.publish(f"compact {dataset}", rewrite={dataset: overwrite})

    def _parts(self, dataset: str) -> dict[str, int]:
        """Map each current directory to the number of writes it contains."""
        return self._state["datasets"].get(dataset, {}).get("parts", {})

    def _write(self, dataset: str, version: str, change: PartialOverwrite) -> dict:
        new_part = f"{dataset}/{version}"
        df = change.rows
        old_parts = self._parts(dataset)
        df.write.parquet(f"{self.folder}/{new_part}", partitionBy=change.split_by)
        parts = {
            x: n
            for x, n in old_parts.items()
            if f"{self.folder}/{x}" not in change.paths
        }
        if change.split_by:
            df = df.drop(change.split_by)
            partitions = filesystem.list_names(self.spark, f"{self.folder}/{new_part}")
            parts |= {f"{new_part}/{partition}": 1 for partition in partitions}
        else:
            parts[new_part] = max(sum(old_parts.values()) - sum(parts.values()), 1)
        return {"parts": parts, "schema": df.schema.jsonValue()}

    def _export(self, part: str, write_fn: Callable[[str], object]) -> dict:
        write_fn(f"{self.folder}/{part}")
        return {"parts": {part: 1}}

    def _receipt_file(self, number: int) -> str:
        return f"{self.folder}/_published/{number:010d}.json"

    def _receipt(self, number: int) -> dict:
        return json.loads(filesystem.read_text(self.spark, self._receipt_file(number)))

    def _count_receipts(self) -> int:
        """Count manifests by binary search. Consecutive numbering avoids a directory listing."""

        def is_missing(number: int) -> bool:
            return not filesystem.exists(self.spark, self._receipt_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)
