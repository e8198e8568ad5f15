"""Warehouse tables on plain Parquet, with atomic commits.

Parquet has no MERGE, and overwriting a directory while a job reads it loses data. Data files are therefore
immutable: each load writes a new ``load=...`` directory, then commits a small JSON manifest under
``_versions``. The manifest lists the table's directories, or individual files if a directory is only partly
referenced. Readers see the previous version until the manifest exists. Concurrent writers are not supported.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, input_file_name, substring_index

from tallyhouse.session import (
    new_checkpoint_path,
    materialize,
    new_staging_path,
    temporary_stages,
)
from tallyhouse.sources.buckets import (
    BUCKET_BYTES,
    compute_bucket_count,
    read_bucketed,
    write_bucketed,
)
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.schemas import to_ddl

Period = date | int | None

# Spark's partition name for null values.
_NULL_PERIOD = "__HIVE_DEFAULT_PARTITION__"
_WHOLE_TABLE = ""
_MAX_FOLDERS = 64
_MAX_BROADCAST_KEYS = 1_000_000
_MAX_SORTED_BYTES = 64 * 1024**2


class MissingSnapshotError(LookupError):
    """Raised when a required table or period has not been loaded."""


@dataclass(frozen=True)
class TableSpec:
    """The schema, constraints and storage layout of a warehouse table.

    ``period`` is the date or integer partition column; each partition can be read or overwritten
    independently. Parquet enforces no constraints, so audits count violations of ``key``, ``not_null``
    and ``checks`` (rule names mapped to SQL predicates that match invalid rows).
    ``bucket_by`` is the join key between a cumulative table and its new data. With ``few_periods``,
    every task may write a file to each partition, which avoids a full shuffle.
    ``compression`` overrides the session's Parquet codec for all writes except cumulative updates.
    """

    name: str
    columns: Mapping[str, str]
    period: str | None = None
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    bucket_by: str | None = None
    few_periods: bool = False
    compression: str | None = None

    @property
    def rules(self) -> dict[str, str]:
        """All row-level rules, as names mapped to SQL predicates that match invalid rows."""
        return {
            f"{column}_null": f"`{column}` IS NULL" for column in self.not_null
        } | dict(self.checks)


class Table:
    """A versioned Parquet table. Before the first load, reads return an empty DataFrame with the declared schema."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, path)
        self._bucket_bytes = bucket_bytes
        self._written_here: set[str] = set()
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest, which another process may have committed."""
        versions = self._folder.names("_versions")
        self._state = {
            "version": 0,
            "columns": dict(self.spec.columns),
            "folders": {},
            "notes": {},
        }
        if versions:
            self._state = json.loads(
                self._folder.read_text(f"_versions/{versions[-1]}")
            )
        if self._state["columns"] != self.spec.columns:
            raise ValueError(
                f"{self._folder.path} was created with other columns: {self._state['columns']}"
            )

    @property
    def exists(self) -> bool:
        """Whether the table has a committed version."""
        return self._state["version"] > 0

    @property
    def notes(self) -> dict[str, Any]:
        """Load progress metadata, committed atomically with the data."""
        return dict(self._state["notes"])

    @property
    def revision(self) -> int:
        """The version of the last data change. Metadata-only commits do not affect it."""
        return self._state.get("revision", 0)

    @property
    def periods(self) -> list[Period]:
        """The loaded periods, including empty ones, in ascending order."""
        parse = (
            date.fromisoformat if self.spec.columns[self.spec.period] == "date" else int
        )
        labels = self._state["folders"]
        non_null_periods = sorted(
            parse(label) for label in labels if label != _NULL_PERIOD
        )
        return [None, *non_null_periods] if _NULL_PERIOD in labels else non_null_periods

    def read(self, periods: Iterable[Period] | None = None) -> DataFrame:
        """Read the given periods, or the whole table. The result is isolated from later loads until ``reclaim``."""
        return self._read(
            self._state["folders"]
            if periods is None
            else dict.fromkeys(map(_format_period, periods))
        )

    def require(self) -> DataFrame:
        """Read the whole table, raising ``MissingSnapshotError`` if it has not been loaded."""
        if not self.exists:
            raise MissingSnapshotError(f"{self._folder.path} has not been loaded")
        return self.read()

    def snapshot(self, period: Period) -> DataFrame:
        """Read one period, raising ``MissingSnapshotError`` if it has not been loaded."""
        self._check_loaded(period)
        return self.read([period])

    def write_snapshot(
        self, rows: DataFrame, period: Period, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Overwrite the partition for ``period`` with ``rows``, leaving other partitions unchanged."""
        self.write(rows, [period], notes)

    def write(
        self,
        rows: DataFrame,
        periods: Iterable[Period] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the partitions for ``periods`` with ``rows``, or the whole table if ``periods`` is None."""
        if periods is None:
            self._commit(self._stage(rows, several_periods=True), notes)
            return
        cleared = {_format_period(period): [] for period in periods}
        staged = self._stage(rows, several_periods=len(cleared) > 1)
        if unexpected := staged.keys() - cleared.keys():
            raise ValueError(
                f"rows for {self.spec.name} lie outside the periods being replaced: {sorted(unexpected)}"
            )
        self._commit(self._state["folders"] | cleared | staged, notes)

    def advance(
        self,
        previous_period: Period,
        period: Period,
        step: Callable[[DataFrame], DataFrame],
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Apply ``step`` to the ``previous_period`` snapshot, which must exist, and write the result to ``period``.

        ``step`` must end in a join on ``bucket_by``. Snapshots are bucketed once they are large enough,
        after which the join shuffles only the new data, not the accumulated state.
        """
        self._check_loaded(previous_period)
        self._cumulate(
            _format_period(previous_period), _format_period(period), step, notes
        )

    def merge(
        self,
        step: Callable[[DataFrame], DataFrame],
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Apply ``step`` to an unpartitioned table and overwrite it with the result. See ``advance``."""
        self._cumulate(_WHOLE_TABLE, _WHOLE_TABLE, step, notes)

    def append(self, rows: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Append ``rows`` without rewriting existing files."""
        self._add(self._state["folders"], [(self._arranged(rows), None)], notes)

    def replace(
        self,
        keys: DataFrame,
        rows: DataFrame | None = None,
        within: Iterable[Period] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Delete the rows that match ``keys`` on all of its columns, and insert ``rows``.

        Only files with matching rows are rewritten. They are found by scanning just the key columns, limited
        to the ``within`` periods if given. Files are rewritten in groups whose delete keys are small enough
        to broadcast, which avoids shuffling the retained rows.
        """
        file_keys = self.read(within).select(
            *keys.columns, input_file_name().alias("_file")
        )
        rel_path = substring_index("_file", "/", -3 if self.spec.period else -2)
        with temporary_stages(self.spark):
            deletes = materialize(
                file_keys.withColumn("_file", rel_path)
                .join(keys, keys.columns, "left_semi")
                .distinct()
            )
            delete_counts = dict(deletes.groupBy("_file").count().collect())

            def read_retained(files: list[str], keys_df: DataFrame) -> DataFrame:
                can_broadcast = (
                    sum(delete_counts[file] for file in files) <= _MAX_BROADCAST_KEYS
                )
                return self._scan(files).join(
                    broadcast(keys_df) if can_broadcast else keys_df,
                    keys.columns,
                    "left_anti",
                )

            groups = list(self._rewrite_groups(delete_counts))
            group_keys = _partition_keys_by_file_group(
                deletes, [files for files, _ in groups]
            )
            loads = [
                (read_retained(files, keys_df), folder)
                for (files, folder), keys_df in zip(groups, group_keys)
            ]
            if rows is not None:
                loads.append((self._arranged(rows), None))
            self._add(self._without(set(delete_counts)), loads, notes)

    def compact(
        self,
        max_folders: int = _MAX_FOLDERS,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact partitions that span more than ``max_folders`` directories, applying ``combine`` if given."""
        partitions = self._state["folders"]
        if fragmented := [
            label
            for label, parts in partitions.items()
            if len(set(map(_get_part_folder, parts))) > max_folders
        ]:
            rows = self._read(fragmented)
            self._commit(
                partitions
                | self._stage(combine(rows) if combine else rows, several_periods=True),
                None,
            )

    def annotate(self, notes: Mapping[str, Any]) -> None:
        """Merge ``notes`` into the table metadata without changing any data."""
        if self.notes | dict(notes) != self.notes:
            self._commit(self._state["folders"], notes)

    def drop(self, periods: Iterable[Period]) -> None:
        """Drop the partitions for ``periods`` from the manifest. File cleanup is left to ``reclaim``."""
        dropped = set(map(_format_period, periods))
        partitions = self._state["folders"]
        if dropped & partitions.keys():
            self._commit(
                {
                    label: folders
                    for label, folders in partitions.items()
                    if label not in dropped
                },
                None,
            )

    def reclaim(self) -> None:
        """Delete directories written by this instance that the current manifest no longer references.

        Nothing else is deleted; use ``unused_folders`` to list orphaned data from earlier runs.
        """
        for folder in self._written_here - set(
            map(_get_part_folder, self._used_parts())
        ):
            self._folder.remove(folder)
            self._written_here.discard(folder)

    def unused_folders(self) -> list[str]:
        """List orphaned paths from overwritten, dropped or uncommitted loads, for the storage owner to clean up.

        For a partly referenced directory, only its unreferenced files are listed.
        """
        load_dirs = [
            name for name in self._folder.names("") if name.startswith("load=")
        ]
        existing = {
            folder
            for load in load_dirs
            for (folder,) in self._folders_of(load).values()
        }
        referenced = self._used_parts()
        partly_referenced = set(map(_get_part_folder, referenced)) - referenced
        existing = (existing - partly_referenced).union(
            *map(self._files_in, partly_referenced)
        )
        return [f"{self._folder.path}/{part}" for part in sorted(existing - referenced)]

    def _used_parts(self) -> set[str]:
        return {part for parts in self._state["folders"].values() for part in parts}

    def _files_in(self, folder: str) -> list[str]:
        return [f"{folder}/{name}" for name in self._folder.names(folder)]

    def _without(self, files: set[str]) -> dict[str, list[str]]:
        affected_dirs = set(map(_get_part_folder, files))

        def get_retained(part: str) -> list[str]:
            return [
                file
                for file in (self._files_in(part) if part in affected_dirs else [part])
                if file not in files
            ]

        partitions = self._state["folders"]
        return {
            label: [file for part in parts for file in get_retained(part)]
            for label, parts in partitions.items()
        }

    def _rewrite_groups(
        self, delete_counts: Mapping[str, int]
    ) -> Iterator[tuple[list[str], str | None]]:
        """Yield groups of files to rewrite together.

        Spark sorts multi-partition writes, so large rewrites are split by partition.
        """
        split_by_period = (
            self.spec.period
            and sum(map(self._folder.size, delete_counts)) > _MAX_SORTED_BYTES
        )
        counts_by_period: dict[str | None, dict[str, int]] = {}
        for file, count in delete_counts.items():
            counts_by_period.setdefault(
                file.split("/")[1] if split_by_period else None, {}
            )[file] = count
        for partition_dir, file_counts in counts_by_period.items():
            yield from (
                (files, partition_dir)
                for files in _group_by_size(file_counts, _MAX_BROADCAST_KEYS)
            )

    def _add(
        self,
        kept: dict[str, list[str]],
        loads: list[tuple[DataFrame, str | None]],
        notes: Mapping[str, Any] | None,
    ) -> None:
        for rows, partition_dir in loads:
            staged = self._store(rows, partition_dir)
            kept = kept | {
                label: kept.get(label, []) + new_parts
                for label, new_parts in staged.items()
            }
        self._commit(kept, notes)

    def _check_loaded(self, period: Period) -> None:
        if _format_period(period) not in self._state["folders"]:
            raise MissingSnapshotError(f"{self.spec.name} has no snapshot for {period}")

    def _read(self, labels: Iterable[str]) -> DataFrame:
        partitions = self._state["folders"]
        return self._scan(
            [part for label in labels for part in partitions.get(label, [])]
        )

    def _scan(self, parts: list[str]) -> DataFrame:
        paths = [f"{self._folder.path}/{part}" for part in parts]
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in self.spec.columns.items()
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(to_ddl(self.spec.columns)).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths).selectExpr(*self.spec.columns)

    def _cumulate(
        self,
        source: str,
        target: str,
        step: Callable[[DataFrame], DataFrame],
        notes: Mapping[str, Any] | None,
    ) -> None:
        spec = self.spec
        parts = self._state["folders"].get(source, [])
        file_schema = {
            name: data_type
            for name, data_type in spec.columns.items()
            if name != spec.period
        }
        current_buckets = (
            _parse_bucket_count(parts[0])
            if len(parts) == 1 and parts[0] == _get_part_folder(parts[0])
            else 0
        )
        min_buckets = (
            compute_bucket_count(sum(map(self._folder.size, parts)), self._bucket_bytes)
            if spec.bucket_by
            else 0
        )
        if current_buckets:
            state = read_bucketed(
                self.spark,
                f"{self._folder.path}/{parts[0]}",
                file_schema,
                spec.bucket_by,
                current_buckets,
            )
        else:
            state = self._read([source]).selectExpr(*file_schema)
            if min_buckets:
                # Bucket a seeded or restated snapshot up front, so neither the join nor the write shuffles it.
                staging_path = new_staging_path(self.spark)
                current_buckets = min_buckets
                write_bucketed(
                    state.repartition(min_buckets, spec.bucket_by),
                    staging_path,
                    spec.bucket_by,
                    min_buckets,
                )
                state = read_bucketed(
                    self.spark, staging_path, file_schema, spec.bucket_by, min_buckets
                )
        rows = _cast_to_schema(step(state), file_schema)

        num_buckets = max(current_buckets, min_buckets)
        folder = self._new_load(num_buckets) + (
            f"/{spec.period}={target}" if spec.period else ""
        )
        path = f"{self._folder.path}/{folder}"
        if num_buckets:
            # The join output is already partitioned by bucket, so repartition only if the bucket count changes.
            bucketed_df = (
                rows
                if num_buckets == current_buckets
                else rows.repartition(num_buckets, spec.bucket_by)
            )
            write_bucketed(bucketed_df, path, spec.bucket_by, num_buckets)
        else:
            rows.write.parquet(path)
        self._written_here.add(folder)
        self._commit(self._state["folders"] | {target: [folder]}, notes)

    def _stage(self, rows: DataFrame, several_periods: bool) -> dict[str, list[str]]:
        return self._store(self._arranged(rows) if several_periods else rows)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        rows = _cast_to_schema(rows, self.spec.columns)
        # Rebalance so tasks do not each write a small file to every partition; Spark splits oversized partitions.
        # Cumulative tables skip this because each task writes all of its keys to every snapshot.
        if self.spec.period and not (self.spec.bucket_by or self.spec.few_periods):
            return rows.hint("rebalance", self.spec.period)
        return rows

    def _store(
        self, rows: DataFrame, partition_dir: str | None = None
    ) -> dict[str, list[str]]:
        rows = _cast_to_schema(rows, self.spec.columns)
        load_dir = self._new_load()
        path = f"{self._folder.path}/{load_dir}"
        if partition_dir:
            rows.drop(self.spec.period).write.parquet(
                f"{path}/{partition_dir}", compression=self.spec.compression
            )
        else:
            rows.write.parquet(
                path, partitionBy=self.spec.period, compression=self.spec.compression
            )
        staged = self._folders_of(load_dir)
        self._written_here.update(folder for (folder,) in staged.values())
        return staged

    def _new_load(self, num_buckets: int = 0) -> str:
        name = f"load=v{self._state['version'] + 1:08d}-{uuid.uuid4().hex[:8]}"
        return f"{name}-{num_buckets}buckets" if num_buckets else name

    def _folders_of(self, load: str) -> dict[str, list[str]]:
        if not self.spec.period:
            return {_WHOLE_TABLE: [load]}
        return {
            name.partition("=")[2]: [f"{load}/{name}"]
            for name in self._folder.names(load)
        }

    def _commit(
        self, folders: dict[str, list[str]], notes: Mapping[str, Any] | None
    ) -> None:
        version = self._state["version"] + 1
        manifest = self._state | {
            "version": version,
            "folders": folders,
            "notes": self.notes | dict(notes or {}),
        }
        if folders != self._state["folders"]:
            manifest["revision"] = version
        self._folder.create_text(
            f"_versions/{version:08d}.json", json.dumps(manifest, indent=1)
        )
        self._state = manifest


class Warehouse:
    """A collection of tables under ``root``, which defaults to a new path in the checkpoint directory."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        self.spark = spark
        self._bucket_bytes = bucket_bytes
        self.root = root or new_checkpoint_path(spark, "warehouse")
        self._tables: dict[str, Table] = {}

    def __getitem__(self, spec: TableSpec) -> Table:
        if spec.name not in self._tables:
            # Use setdefault so concurrent jobs that open the same table get the same instance.
            self._tables.setdefault(
                spec.name,
                Table(self.spark, f"{self.root}/{spec.name}", spec, self._bucket_bytes),
            )
        return self._tables[spec.name]

    def tidy(self) -> None:
        """Run ``reclaim`` and then ``compact`` on every table opened through this instance."""
        for table in list(self._tables.values()):
            table.reclaim()
            table.compact()

    def register_views(self, specs: Iterable[TableSpec]) -> None:
        """Register the current version of each table as a temporary view with the same name."""
        for spec in specs:
            self[spec].read().createOrReplaceTempView(spec.name)


def _cast_to_schema(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return rows.selectExpr(
        *[
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        ]
    )


def _group_by_size(sizes: Mapping[str, int], limit: int) -> Iterator[list[str]]:
    """Yield groups of names with a total size of at most ``limit``. An oversized item gets its own group."""
    group, total = [], 0
    for name, size in sorted(sizes.items()):
        if group and total + size > limit:
            yield group
            group, total = [], 0
        group.append(name)
        total += size
    yield group


def _partition_keys_by_file_group(
    deletes: DataFrame, groups: list[list[str]]
) -> list[DataFrame]:
    """Return the distinct delete keys for each file group, partitioned once so each group scans only its own."""
    if len(groups) < 2:
        return [deletes.drop("_file").distinct() for _ in groups]
    lookup = [
        {"_file": file, "_group": group_id}
        for group_id, files in enumerate(groups)
        for file in files
    ]
    grouped_df = deletes.join(
        deletes.sparkSession.createDataFrame(pa.Table.from_pylist(lookup)), "_file"
    ).drop("_file")
    partitioned_df = materialize(
        grouped_df.repartition("_group").distinct(), partition_by="_group"
    )
    return [
        partitioned_df.filter(col("_group") == group_id).drop("_group")
        for group_id in range(len(groups))
    ]


def _get_part_folder(part: str) -> str:
    return part.rpartition("/")[0] if part.endswith(".parquet") else part


def _parse_bucket_count(folder: str) -> int:
    match = re.search(r"-(\d+)buckets", folder)
    return int(match[1]) if match else 0


def _format_period(period: Period) -> str:
    return _NULL_PERIOD if period is None else str(period)
