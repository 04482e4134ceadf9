"""Table storage for the processed folder, with one Parquet folder per table.

A full write goes to `_staging` and is swapped in once committed; the previous version moves to `_replaced`.
A failed write therefore loses no data, and a table can be overwritten by a query that reads it. Full writes use
Zstandard compression unless the session sets `spark.sql.parquet.compression.codec`.

Parquet files are immutable, and rewriting a large table for every small load is too expensive, so updates are
merge-on-read: `upsert` writes only the changed rows to a numbered patch inside the table folder, and `read` applies
the patches until `compact` merges them into the base table. Only committed tables and patches are visible.
"""

from __future__ import annotations

import time
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from procurelens.operators.keyed import keep_first, union_by_name
from procurelens.operators.patches import (
    VERSION_COLUMNS,
    merge_patches,
    get_latest_changes,
    get_upserted_rows,
    apply_patch,
    apply_patch_bucketed,
)
from procurelens.sources import files
from procurelens.sources.buckets import get_bucket_count, read_bucketed, write_bucketed
from procurelens.sources.tables import Table

# Table metadata keys: the as-of date of the overdue flags, and the time of the last full write before compaction.
AS_OF, _WRITTEN_AT = "as_of", "written_at"


class _Patch(NamedTuple):
    """A stored patch covering the upserts numbered `first` through `number`."""

    number: int
    first: int

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{self.first:010d}"


class TableStore:
    """Reads and writes the tables of one processed folder. Assumes one writer per table at a time.

    Patches use tiered compaction: every `fold_every` patches in a tier are merged into one in the next tier.
    The number of patches opened per read and the number of rewrites per row thus grow only logarithmically.
    """

    def __init__(self, spark: SparkSession, folder: str, fold_every: int = 16):
        if fold_every < 2:
            raise ValueError(f"it takes at least 2 patches to fold, got {fold_every}")
        self.spark = spark
        self.folder = str(folder)
        self.fold_every = fold_every
        # Schema inference triggers a Spark job, so cache schemas by folder and commit time.
        self._schemas: dict[tuple[str, int], StructType] = {}

    def path(self, table: Table) -> str:
        """Return the path of the table's folder."""
        return f"{self.folder}/{table.name}.parquet"

    def exists(self, table: Table, before: int | None = None) -> bool:
        """Return whether `read` would find the table. A partially written table is treated as missing."""
        return files.is_complete(self.spark, self.path(table)) or bool(
            self._patches(table, before)
        )

    def written_at(self, table: Table) -> int:
        """Return the time of the last full write, in epoch milliseconds. Compaction does not change it."""
        return int(
            self.noted(table, _WRITTEN_AT)
            or files.get_commit_time(self.spark, self.path(table))
        )

    def write(self, table: Table, df: DataFrame, buckets: int | None = None) -> None:
        """Overwrite the table. If it has a single key column, pass `buckets` to bucket it by that column."""
        self._swap_in(table, self._stage(table, df, buckets), df.schema)

    def compact(self, table: Table) -> bool:
        """Merge all patches into the base table without changing the result of `read`. Return whether any existed.

        Preserves bucketing, metadata and `versions`. Patch numbers reset, so do not use on tables written by a stream.
        """
        if not self._patches(table):
            return False
        folder, df = self.path(table), self.read(table)
        staging_path = self._stage(table, df, get_bucket_count(self.spark, folder))
        if (versions := self.versions(table)) is not None:
            self._commit(
                get_latest_changes(versions, table.key), f"{staging_path}/_versions"
            )
        written_at = (
            self.written_at(table) if files.is_complete(self.spark, folder) else None
        )
        for name, value in {
            AS_OF: self.noted(table, AS_OF),
            _WRITTEN_AT: written_at,
        }.items():
            if value is not None:
                self._note_in(staging_path, name, value)
        self._swap_in(table, staging_path, df.schema)
        return True

    def versions(self, table: Table) -> DataFrame | None:
        """Return the key and `VERSION_COLUMNS` of upserts and deletes since the last full write, if any."""
        versions_path = f"{self.path(table)}/_versions"
        version_dfs = (
            [self._scan(versions_path)]
            if files.is_complete(self.spark, versions_path)
            else []
        )
        if (patch := self.upserted_rows(table)) is not None and set(
            VERSION_COLUMNS
        ) <= set(patch.columns):
            version_dfs.append(patch.select(*table.key, *VERSION_COLUMNS))
        return union_by_name(*version_dfs) if version_dfs else None

    def note(self, table: Table, name: str, value: str) -> None:
        """Set a short metadata value on a table. It persists until it is set again or the table is overwritten."""
        self._note_in(self.path(table), name, value)

    def noted(self, table: Table, name: str) -> str | None:
        """Return the latest metadata value for `name`, or None if it is not set."""
        latest_marker = next(
            files.list_names_descending(self.spark, self.path(table), f"_{name}@"), None
        )
        return latest_marker and latest_marker.rpartition("@")[2]

    def append(self, table: Table, df: DataFrame, batch: int) -> None:
        """Add a batch to an append-only table. Writing the same batch again overwrites its partition."""
        df.write.mode("overwrite").parquet(f"{self.path(table)}/append_batch={batch}")
        files.mark_complete(self.spark, self.path(table))

    def upsert(self, table: Table, patch: DataFrame, number: int | None = None) -> None:
        """Atomically insert, update or (where `is_deleted`) delete rows by key.

        Streams pass the batch id as `number`, so that a retried batch overwrites its own patch.
        """
        prior_patches = self._patches(table, before=number)
        if number is None:
            number = prior_patches[-1].number + 1 if prior_patches else 0
        merge_span = 1
        while (number + 1) % (merge_span * self.fold_every) == 0:
            merge_span *= self.fold_every
        df = patch.withColumn("_patch", lit(number).cast("long"))
        first_number = number
        if patches_to_merge := [
            prior for prior in prior_patches if prior.number > number - merge_span
        ]:
            df = self._read_patches(table, patches_to_merge).unionByName(
                df, allowMissingColumns=True
            )
            df = keep_first(df, table.key, [desc("_patch")])
            first_number = patches_to_merge[0].first
            self._schemas.clear()
        self._commit(df, self._patch_path(table, _Patch(number, first_number)))

    def read(
        self, table: Table, before: int | None = None, pending: DataFrame | None = None
    ) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later upserts.

        Pass `before` to apply only patches below that number, or `pending` to also apply an uncommitted patch.
        """
        folder = self.path(table)
        patch = self.upserted_rows(table, before)
        if pending is not None:
            patch = (
                pending if patch is None else merge_patches(patch, pending, table.key)
            )
        if not files.is_complete(self.spark, folder):
            if patch is None:
                raise FileNotFoundError(f"no complete table at {folder}")
            return get_upserted_rows(patch)
        base_df = self._scan(folder).drop("append_batch")
        if buckets := get_bucket_count(self.spark, folder):
            base_df = read_bucketed(
                self.spark, folder, base_df.schema, *table.key, buckets
            )
            return (
                base_df
                if patch is None
                else apply_patch_bucketed(base_df, patch, *table.key)
            )
        return base_df if patch is None else apply_patch(base_df, patch, table.key)

    def upserted_rows(
        self, table: Table, before: int | None = None
    ) -> DataFrame | None:
        """Return the latest upsert or delete per key since the table was written, or None if there are no patches."""
        patches = self._patches(table, before)
        if not patches:
            return None
        df = self._read_patches(table, patches)
        return (
            df if len(patches) == 1 else keep_first(df, table.key, [desc("_patch")])
        ).drop("_patch")

    def _stage(self, table: Table, df: DataFrame, buckets: int | None) -> str:
        staging_path = f"{self.folder}/_staging/{table.name}-{uuid.uuid4().hex}"
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        if buckets:
            write_bucketed(df, staging_path, *table.key, buckets, codec)
        else:
            df.write.parquet(staging_path, compression=codec)
        files.mark_complete(self.spark, staging_path)
        return staging_path

    def _swap_in(self, table: Table, staging_path: str, schema: StructType) -> None:
        folder = self.path(table)
        backup_path = f"{self.folder}/_replaced/{table.name}-{time.time_ns()}"
        folder_exists = files.exists(self.spark, folder)
        if folder_exists:
            files.move(self.spark, folder, backup_path)
        try:
            files.move(self.spark, staging_path, folder)
        except Exception:
            if folder_exists:
                files.move(self.spark, backup_path, folder)
            raise
        self._schemas[folder, files.get_commit_time(self.spark, folder)] = schema

    def _note_in(self, folder: str, name: str, value: object) -> None:
        latest_marker = next(
            files.list_names_descending(self.spark, folder, f"_{name}@"), None
        )
        number = int(latest_marker.split("@")[1]) + 1 if latest_marker else 0
        files.touch(self.spark, f"{folder}/_{name}@{number:010d}@{value}")

    def _commit(self, df: DataFrame, folder: str) -> None:
        df.write.mode("overwrite").parquet(folder)
        files.mark_complete(self.spark, folder)
        self._schemas[folder, files.get_commit_time(self.spark, folder)] = df.schema

    def _scan(self, *folders: str) -> DataFrame:
        cache_key = folders[-1], files.get_commit_time(self.spark, folders[-1])
        if schema := self._schemas.get(cache_key):
            return self.spark.read.schema(schema).parquet(*folders)
        df = self.spark.read.parquet(*folders)
        self._schemas[cache_key] = df.schema
        return df

    def _patches(self, table: Table, before: int | None = None) -> list[_Patch]:
        """List the committed patches that have not been merged into a later patch, oldest first."""
        patches = []
        for name in files.list_names_descending(
            self.spark, f"{self.path(table)}/_patches"
        ):
            patch = _Patch(*map(int, name.split("-")))
            is_in_range = before is None or patch.number < before
            if is_in_range and files.is_complete(
                self.spark, self._patch_path(table, patch)
            ):
                patches.insert(0, patch)
                before = patch.first
            if before == 0:
                break
        return patches

    def _read_patches(self, table: Table, patches: list[_Patch]) -> DataFrame:
        return self._scan(*(self._patch_path(table, patch) for patch in patches))

    def _patch_path(self, table: Table, patch: _Patch) -> str:
        return f"{self.path(table)}/_patches/{patch.name}"
