"""Versioned, file-backed tables with atomic commits.

Plain Parquet folders have no transactions, so every write goes to a new subfolder and is then
committed by a small JSON manifest listing the subfolders that make up the table:

    orders/_versions/00000002.json
    orders/00000001-<id>/part-*.parquet
    orders/00000002-<id>/part-*.parquet

A job that stops before writing the manifest leaves the table unchanged. Appends periodically
compact small subfolders, so manifest size and read overhead do not grow with the number of
appends. A table supports one writer at a time, except that appends may run concurrently so that
several jobs can share a log table.
"""

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.operators.frames import create_literal_df
from curbside.scratch import new_scratch_path
from curbside.sources import files
from curbside.sources.formats import PARQUET, FileFormat

Progress = int | str | None
# Maps each partition to its data subfolders.
_Folders = dict[str, list[str]]

_PARTITION = "table_partition"
_UNPARTITIONED = "all"
# Up to this many partitions, writing one file per task and partition is cheaper than a shuffle.
_FEW_PARTITIONS = 4
# When a partition reaches this many subfolders, its newest ones are compacted.
MAX_FOLDERS = 16
_VERSION_FILE = "{:08d}.json"
# One lock per table path, to serialize commits across the threads of a job.
_commit_locks = defaultdict(threading.Lock)


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    folders: _Folders = field(default_factory=dict)
    progress: Progress = None

    def widened_by(self, other: StructType) -> StructType:
        """Merge schemas, keeping stored columns and types and appending new ones from `other`."""
        stored_fields = StructType.fromJson(self.schema).fields if self.schema else []
        stored_names = {column.name.lower() for column in stored_fields}
        return StructType(
            stored_fields
            + [column for column in other if column.name.lower() not in stored_names]
        )


@dataclass(frozen=True, eq=False)
class Table:
    """A versioned table stored under `path`.

    `partition_by` is an expression of bounded cardinality, such as a day or an id bucket. It lets
    an update read and rewrite only the affected partitions. Set `small_partitions` when each
    partition fits in a single task, so that they are written in parallel.

    Each write can record `progress`, such as a batch id or a high-water mark. It is committed
    atomically with the data, so a restarted job can tell exactly what has been applied.

    With `keep_versions`, a subfolder written by this instance is deleted once it has been
    unreferenced for that many versions. Nothing else is ever deleted.
    """

    spark: SparkSession
    path: str
    partition_by: Column | None = None
    small_partitions: bool = False
    file_format: FileFormat = PARQUET
    keep_versions: int | None = None
    _last_use: dict[str, int] = field(default_factory=dict, init=False, repr=False)

    def version(self) -> int:
        """Return the current version, which is the number of commits."""
        return files.count_numbered_files(
            self.spark, f"{self.path}/_versions", _VERSION_FILE
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return files.exists(self.spark, self._version_path(1))

    def progress(self) -> Progress:
        """Return the most recently committed progress marker."""
        return self._current().progress

    def folders(self) -> list[str]:
        """Return the current version's data folders. Retention may delete any others."""
        return self._paths(self._current().folders)

    def read(
        self,
        partitions: Collection[str] | None = None,
        if_missing: StructType | str | None = None,
    ) -> DataFrame:
        """Read the current version. A missing table is empty if `if_missing` provides a schema."""
        version = self._current()
        schema = StructType.fromJson(version.schema) if version.number else if_missing
        if schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        selected = version.folders.keys() if partitions is None else set(partitions)
        folders = {
            name: subfolders
            for name, subfolders in version.folders.items()
            if name in selected
        }
        return self._read(folders, schema)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in `rows`."""
        if self.partition_by is None:
            return [_UNPARTITIONED]
        return [
            partition
            for (partition,) in rows.select(self._label()).distinct().collect()
        ]

    def replace(self, rows: DataFrame, progress: Progress = None) -> DataFrame:
        """Overwrite the table and return its new contents. `rows` may derive from this table."""
        current = self._current()
        new_folders = self._save(rows, current)
        self._publish(current, rows.schema, {}, new_folders, progress)
        return self._read(new_folders, rows.schema)

    def append(
        self,
        rows: DataFrame,
        progress: Progress = None,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows.hint(
            "rebalance"
        ),
    ) -> DataFrame:
        """Append rows, matching columns by name, and return them as stored.

        New columns are null for existing rows. `compact_fn` is applied to previously appended
        rows when compaction rewrites them.
        """
        with _commit_locks[self.path]:
            base = self._compact(self._current(), compact_fn)
        rows = rows.to(base.widened_by(rows.schema))
        new_folders = self._save(rows, base)
        with _commit_locks[self.path]:
            current = self._current()
            schema = current.widened_by(rows.schema)
            self._publish(current, schema, current.folders, new_folders, progress)
        return self._read(new_folders, rows.schema)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str], progress: Progress = None
    ) -> None:
        """Overwrite the listed partitions with `rows`, truncating any that receive no rows."""
        current = self._current()
        rows = rows.to(current.widened_by(rows.schema))
        new_folders = self._save(
            rows, current, regroup=len(partitions) > _FEW_PARTITIONS
        )
        retained = {
            name: subfolders
            for name, subfolders in current.folders.items()
            if name not in partitions
        }
        self._publish(current, rows.schema, retained, new_folders, progress)

    def _compact(
        self, current: _Version, compact_fn: Callable[[DataFrame], DataFrame]
    ) -> _Version:
        to_compact = {
            name: self._worth_merging(subfolders)
            for name, subfolders in current.folders.items()
            if len(subfolders) >= MAX_FOLDERS
        }
        if not to_compact:
            return current
        schema = StructType.fromJson(current.schema)
        new_folders = self._save(compact_fn(self._read(to_compact, schema)), current)
        retained = {
            name: [
                folder
                for folder in subfolders
                if folder not in to_compact.get(name, ())
            ]
            for name, subfolders in current.folders.items()
        }
        return self._publish(current, schema, retained, new_folders, None)

    def _worth_merging(self, subfolders: list[str]) -> list[str]:
        """Select the newest subfolders, at least two, for size-tiered compaction.

        The selection starts at the oldest subfolder that is no larger than all newer ones combined,
        so a row is rewritten roughly once each time the data appended after it doubles.
        """
        sizes = [
            files.folder_bytes(self.spark, f"{self.path}/{folder}")
            for folder in subfolders
        ]
        start_indices = (
            i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])
        )
        return subfolders[next(start_indices, -2) :]

    def _version_path(self, number: int) -> str:
        return f"{self.path}/_versions/{_VERSION_FILE.format(number)}"

    def _current(self) -> _Version:
        if not (number := self.version()):
            return _Version()
        return _Version(
            **json.loads(files.read_text(self.spark, self._version_path(number)))
        )

    def _paths(self, folders: _Folders) -> list[str]:
        return [
            f"{self.path}/{folder}"
            for subfolders in folders.values()
            for folder in subfolders
        ]

    def _read(self, folders: _Folders, schema: StructType | str) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], schema).limit(0)
        return self.file_format.read(self.spark, self._paths(folders), schema)

    def _label(self) -> Column:
        return F.coalesce(
            F.nullif(self.partition_by.cast("string"), F.lit("")), F.lit("null")
        )

    def _save(self, rows: DataFrame, base: _Version, regroup: bool = True) -> _Folders:
        """Stage data files in a new subfolder, invisible to readers until committed."""
        folder = f"{base.number + 1:08d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.path}/{folder}"
        if self.partition_by is None:
            self.file_format.writer(rows).save(path)
            return {_UNPARTITIONED: [folder]}
        output_df = rows.withColumn(_PARTITION, self._label())
        if self.small_partitions:
            output_df = output_df.repartition(
                self.spark.sparkContext.defaultParallelism, _PARTITION
            )
        elif regroup:
            # Rebalance to avoid small files while still splitting partitions too large for a task.
            output_df = output_df.hint("rebalance", _PARTITION)
        self.file_format.writer(output_df).partitionBy(_PARTITION).save(path)
        return {
            unquote(name.removeprefix(f"{_PARTITION}=")): [f"{folder}/{name}"]
            for name in files.list_names(self.spark, path)
            if name.startswith(_PARTITION)
        }

    def _publish(
        self,
        base: _Version,
        schema: StructType,
        kept: _Folders,
        new_folders: _Folders,
        progress: Progress,
    ) -> _Version:
        progress = base.progress if progress is None else progress
        folders = {
            name: kept.get(name, []) + new_folders.get(name, [])
            for name in kept | new_folders
        }
        version = _Version(
            base.number + 1, schema.toNullable().jsonValue(), folders, progress
        )
        manifest_json = json.dumps(asdict(version))
        files.publish_text(
            self.spark, self._version_path(version.number), manifest_json
        )
        if self.keep_versions:
            self._expire(version, new_folders)
        return version

    def _expire(self, version: _Version, new_folders: _Folders) -> None:
        referenced_paths = set(self._paths(version.folders))
        for path in [*self._last_use, *self._paths(new_folders)]:
            if path in referenced_paths:
                self._last_use[path] = version.number
            elif version.number - self._last_use[path] >= self.keep_versions:
                files.delete_folder(self.spark, path)
                del self._last_use[path]


class Warehouse:
    """A folder of named tables. Defaults to a new folder in the shared scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark)

    def path(self, name: str) -> str:
        """Return the path of `name` within the warehouse."""
        return f"{self.folder}/{name}"

    def table(self, name: str, **options) -> Table:
        """Return the named table, which may not exist yet. `options` are passed to `Table`."""
        return Table(self.spark, self.path(name), **options)
