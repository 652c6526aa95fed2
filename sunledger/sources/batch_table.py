"""A Parquet table with atomic batch commits, so an interrupted job never exposes a partial write.

    <path>/rows/batch=N/...    data for batch N, one folder per partition
    <path>/journal/batch=N/    optional journal records, committed atomically with the batch
    <path>/_log/N.started      marker that reserves batch number N
    <path>/_log/V.json         manifest listing the folders in table version V

Reads are always a plain scan of the latest version's folders. Upserts are copy-on-write and rewrite only folders
with matching rows. Files are never deleted. Only one job may write to a table at a time.
"""

import bisect
import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, regexp_extract, struct
from pyspark.sql.types import StructType

from sunledger.operators.lookup import skew_safe_join, fits_broadcast
from sunledger.sources.filesystem import Location
from sunledger.sources.tables import empty_table, write_parquet


class WriteMode(StrEnum):
    """How a batch is applied to the existing rows."""

    APPEND = "append"
    UPSERT = "upsert"
    REPLACE = "replace"


class _Version(NamedTuple):
    number: int
    batch: int
    columns: list[str]
    folders: list[str]
    journals: list[str]


def _get_partition_path(folder: str) -> str:
    return folder.partition("/")[2]


@dataclass(frozen=True)
class BatchTable:
    """A versioned table at ``path``. Upserts replace existing rows with the same ``key`` and partition.

    For tables with many small batches, set ``compact_after`` to compact partitions that exceed that many folders.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    compact_after: int | None = None

    def append(self, df: DataFrame, **options: str) -> None:
        self.commit(self.stage(df, **options), WriteMode.APPEND)

    def upsert(self, df: DataFrame, journal: DataFrame | None = None) -> None:
        self.commit(self.stage(df, journal), WriteMode.UPSERT)

    def replace(self, df: DataFrame, folders: Sequence[str] | None = None) -> None:
        """Replace the given folders, or the whole table by default, with ``df``."""
        self.commit(self.stage(df), WriteMode.REPLACE, folders)

    def compact(self, folders: Sequence[str] | None = None) -> None:
        """Compact the given folders, or the whole table by default, into one folder per partition."""
        self.replace(self.read(folders), folders)

    def stage(
        self, df: DataFrame, journal: DataFrame | None = None, **options: str
    ) -> int:
        """Write a batch and return its number. The batch is not visible to readers until it is committed."""
        batch_id = self._count_entries("started") + 1
        self._entry(batch_id, "started").create_marker()
        write_parquet(
            df, f"{self.path}/rows/batch={batch_id}", self.partition_by, **options
        )
        if journal is not None:
            write_parquet(journal, f"{self.path}/journal/batch={batch_id}")
        return batch_id

    def commit(
        self, batch_id: int, mode: WriteMode, replaced: Sequence[str] | None = None
    ) -> None:
        """Atomically commit a staged batch."""
        previous = self._newest()
        added = self._folders_of(batch_id)
        if batch_id <= previous.batch:
            raise FileExistsError(
                f"{self.path} has already moved past batch {batch_id}"
            )
        if mode is WriteMode.UPSERT:
            replaced, rewritten = self._rewrite_outdated(previous.folders, added)
            added += rewritten
        elif replaced is None:
            replaced = previous.folders if mode is WriteMode.REPLACE else ()
        folders = sorted({*previous.folders, *added}.difference(replaced))
        journal = (
            [f"batch={batch_id}"]
            if Location(self.spark, f"{self.path}/journal/batch={batch_id}").exists()
            else []
        )
        version = _Version(
            previous.number + 1,
            batch_id,
            previous.columns,
            folders,
            previous.journals + journal,
        )
        self._entry(version.number, "json").publish(json.dumps(version._asdict()))

        folder_counts = Counter(map(_get_partition_path, folders))
        limit = self.compact_after or len(folders)
        if folders_to_compact := [
            folder
            for folder in folders
            if folder_counts[_get_partition_path(folder)] > limit
        ]:
            self.compact(folders_to_compact)

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._count_entries("json")

    def exists(self) -> bool:
        """Return whether any job has started writing to this table."""
        return Location(self.spark, f"{self.path}/_log").exists()

    def folders(self, predicate: Callable[..., bool]) -> list[str]:
        """Return the current folders whose partition values, passed as strings, satisfy ``predicate``."""
        values = {
            folder: [part.partition("=")[2] for part in folder.split("/")]
            for folder in self._newest().folders
        }
        return [
            folder
            for folder, (_, *partition) in values.items()
            if predicate(*partition)
        ]

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given folders. Later commits do not affect the result."""
        return self._scan(self._newest().folders if folders is None else folders)

    def read_staged(self, batch_id: int) -> DataFrame:
        """Read a staged batch so it can be validated before it is committed."""
        return self._scan(self._folders_of(batch_id))

    def read_journal(self, schema: str) -> DataFrame:
        """Read the journal records of every batch ever committed."""
        return self._scan(self._newest().journals, "journal", schema)

    def obsolete_folders(self) -> list[str]:
        """Return the replaced or orphaned data folders, which a retention policy may delete."""
        latest = self._newest()
        written = {
            folder
            for batch_id in range(1, latest.batch)
            for folder in self._folders_of(batch_id)
        }
        return [
            f"{self.path}/rows/{folder}"
            for folder in sorted(written.difference(latest.folders))
        ]

    def _rewrite_outdated(
        self, existing: list[str], added: list[str]
    ) -> tuple[list[str], list[str]]:
        """Rewrite folders that contain upserted keys, dropping the matched rows. Return the old and new folders."""
        if not self.key:
            raise ValueError(f"the table at {self.path} has no key to upsert by")
        partitions = set(map(_get_partition_path, added))
        if not (
            candidate_folders := [
                folder
                for folder in existing
                if _get_partition_path(folder) in partitions
            ]
        ):
            return [], []
        key = struct(*self.key).alias("_key")
        # Skip rows in new partitions: they are pure inserts and may far outnumber the updates.
        shared_partitions = set(map(_get_partition_path, candidate_folders))
        source_df = self._scan(
            [
                folder
                for folder in added
                if _get_partition_path(folder) in shared_partitions
            ]
        )
        keys_df = source_df.dropna(subset=list(self.key)).select(key)
        folder = regexp_extract("_metadata.file_path", r".*/(batch=\d+.*)/", 1).alias(
            "folder"
        )
        target_df = self._scan(candidate_folders).select(key, folder)
        target_df, lookup_df = (
            (target_df, broadcast(keys_df))
            if fits_broadcast(keys_df)
            else (target_df.distinct(), keys_df.hint("merge"))
        )
        outdated = [
            row.folder
            for row in target_df.join(lookup_df, "_key", "left_semi")
            .select("folder")
            .distinct()
            .collect()
        ]
        if not outdated:
            return [], []
        old_df = self._scan(outdated).select(
            "*", key, col("_metadata.row_index").alias("_place")
        )
        unmatched_df = skew_safe_join(
            old_df, keys_df, "_key", "left_anti", spread_by="_place"
        ).drop("_key", "_place")
        return outdated, self._folders_of(self.stage(unmatched_df))

    def _scan(
        self, folders: Sequence[str], subfolder: str = "rows", schema: str | None = None
    ) -> DataFrame:
        read_schema = StructType.fromDDL(schema or self.schema)
        if not folders:
            return empty_table(self.spark, read_schema)
        reader = self.spark.read.schema(read_schema).option(
            "basePath", f"{self.path}/{subfolder}"
        )
        return reader.parquet(
            *(f"{self.path}/{subfolder}/{folder}" for folder in folders)
        ).selectExpr(*read_schema.names)

    def _folders_of(self, batch_id: int) -> list[str]:
        folders = [f"batch={batch_id}"]
        for column in self.partition_by:
            listings = {
                folder: Location(self.spark, f"{self.path}/rows/{folder}").children()
                for folder in folders
            }
            folders = [
                f"{parent}/{name}"
                for parent in listings
                for name in listings[parent]
                if name.startswith(f"{column}=")
            ]
        return folders

    def _newest(self) -> _Version:
        number = self.version()
        columns = StructType.fromDDL(self.schema).names
        if not number:
            return _Version(0, 0, columns, [], [])
        version = _Version(**json.loads(self._entry(number, "json").read()))
        if version.columns != columns:
            raise ValueError(f"{self.path} holds a table with other columns")
        return version

    def _count_entries(self, kind: str) -> int:
        """Count log entries. They are numbered without gaps, so a binary search avoids listing the log."""

        def is_missing(number: int) -> bool:
            return not self._entry(number, kind).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _entry(self, number: int, kind: str) -> Location:
        return Location(self.spark, f"{self.path}/_log/{number:08d}.{kind}")
