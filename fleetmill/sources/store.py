"""A directory of output tables with atomic multi-table commits.

Overwriting a table in place corrupts it if the job fails midway. Instead, every write goes to a new directory, and
a numbered manifest in ``_versions`` then lists the current directories. Readers use the latest manifest.

A table that is published in full is then moved to ``<folder>/<name>``, where any tool can read it, and its previous
version is archived in ``_replaced``. Nothing is ever deleted: ``superseded`` lists what a retention job can remove.
A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetmill.sources.filesystem import StoragePath
from fleetmill.sources.formats import FORMATS
from fleetmill.workspace import (
    materialize,
    new_scratch_path,
    create_empty_df,
    run_concurrently,
)

MOST_FOLDERS_PER_PART = 200
_DEFAULT_PARTITION = 0
_ATTACHMENTS_DIR = "attachments"
_STAGING_DIR = "_staged"
_REPLACED_DIR = "_replaced"


@dataclass(frozen=True)
class TableSpec:
    """An incrementally updated table. ``part`` maps each row to one of a bounded set of integer partitions."""

    name: str
    schema: str
    part: Callable[[], Column] | None = None

    def parts_of(self, rows: DataFrame) -> set[int]:
        return (
            {row[0] for row in rows.select(self.part()).distinct().collect()}
            if self.part
            else {_DEFAULT_PARTITION}
        )


@dataclass
class _Manifest:
    """One version of the store. Each table has a ``format``, a ``schema`` and ``folders`` (directory to partition).

    A published table also records its ``staged`` directory. While that exists, the move is still pending.
    """

    number: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    attachments: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class TableStore:
    """A snapshot of a directory's tables at the time it was opened, plus any changes made through this instance.

    ``publish`` runs its own transaction. All other changes must be made inside ``transaction``.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        """Open a store, which need not exist yet. ``folder`` defaults to a new path in the shared scratch directory."""
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark, "tables")).rstrip("/")
        manifest_files = [
            name for name in self._at("_versions").names() if name.endswith(".json")
        ]
        self._version = (
            _Manifest(
                **json.loads(self._at(f"_versions/{max(manifest_files)}").read_text())
            )
            if manifest_files
            else _Manifest()
        )

    @property
    def notes(self) -> dict[str, Any]:
        """Progress metadata committed atomically with the tables, such as the loads applied so far."""
        return self._version.notes

    @property
    def table_names(self) -> list[str]:
        return sorted(self._version.tables)

    def folders(
        self, name: str, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return a table's current data directories, for tools that read the files directly."""
        staging_dir = self._waiting(name)
        partition_by_dir = (
            {staging_dir: _DEFAULT_PARTITION}
            if staging_dir
            else self._version.tables[name]["folders"]
        )
        return [
            f"{self.folder}/{folder}"
            for folder, partition in partition_by_dir.items()
            if partitions is None or partition in partitions
        ]

    def read(
        self, table: TableSpec | str, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table, or only the given partitions. A ``TableSpec`` that was never written reads as empty."""
        if isinstance(table, TableSpec):
            return (
                self.read(table.name, partitions)
                if table.name in self.table_names
                else create_empty_df(self.spark, table.schema)
            )
        entry = self._version.tables[table]
        schema = StructType.fromJson(entry["schema"])
        return FORMATS[entry["format"]].read(
            self.spark, schema, self.folders(table, partitions)
        )

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's changes atomically on exit. On failure, roll back so that readers never see them."""
        previous_manifest = deepcopy(self._version)
        self._version.number += 1
        try:
            yield
            self._at(f"_versions/{self._version.number:010d}.json").create_text(
                json.dumps(asdict(self._version))
            )
        except BaseException:
            self._version = previous_manifest
            raise

    def publish(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        """Overwrite tables in one transaction, writing them concurrently, then move each to its fixed path.

        If the job fails before the commit, the old tables remain. If it fails after the commit, the next publish
        completes the moves, and until then this class reads the new tables from their staging directories.
        """

        def stage_table(name: str) -> None:
            staging_dir = self._new_folder(f"{_STAGING_DIR}/{name}")
            FORMATS[file_format].write(tables[name], f"{self.folder}/{staging_dir}")
            self._record(name, tables[name], {name: _DEFAULT_PARTITION}, file_format)
            self._version.tables[name]["staged"] = staging_dir

        with self.transaction():
            run_concurrently(self.spark, stage_table, tables)
        for name in self.table_names:
            if pending_dir := self._waiting(name):
                if self._at(name).exists():
                    self._at(name).move_to(
                        self._at(self._new_folder(f"{_REPLACED_DIR}/{name}"))
                    )
                self._at(pending_dir).move_to(self._at(name))

    def replace(
        self,
        table: TableSpec,
        rows: DataFrame,
        partitions: Collection[int] | None = None,
    ) -> None:
        """Overwrite the table, or only the given partitions, with ``rows``."""
        folder = self._new_folder(table.name)
        if table.part:
            # Rebalancing writes a small partition as one file and splits a large one across many tasks.
            partitioned_df = rows.withColumn("part", table.part()).hint(
                "rebalance", "part"
            )
            partitioned_df.write.partitionBy("part").parquet(f"{self.folder}/{folder}")
            partition_dirs = (
                name for name in self._at(folder).names() if name.startswith("part=")
            )
            new_dirs = {
                f"{folder}/{name}": int(name.removeprefix("part="))
                for name in partition_dirs
            }
        else:
            rows.write.parquet(f"{self.folder}/{folder}")
            new_dirs = {folder: _DEFAULT_PARTITION}
        existing_dirs = self._listed(table)
        retained_dirs = {
            folder: partition
            for folder, partition in existing_dirs.items()
            if partitions is not None and partition not in partitions
        }
        self._record(table.name, rows, retained_dirs | new_dirs, "parquet")

    def append(self, table: TableSpec, rows: DataFrame) -> None:
        """Append rows, compacting any partition that small appends have fragmented across too many directories."""
        folder_counts = Counter(self._listed(table).values())
        partitions_to_compact = {
            partition
            for partition, count in folder_counts.items()
            if count >= MOST_FOLDERS_PER_PART
        }
        self.replace(
            table,
            (
                rows.unionByName(self.read(table, partitions_to_compact))
                if partitions_to_compact
                else rows
            ),
            partitions_to_compact,
        )

    def merge(
        self,
        table: TableSpec,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by ``rows`` with ``merge_fn(existing, rows)``. No others are read."""
        rows = materialize(rows)
        if partitions := table.parts_of(rows):
            self.replace(
                table, merge_fn(self.read(table, partitions), rows), partitions
            )

    def attach(self, name: str, save_fn: Callable[[str], None]) -> None:
        """Store a non-tabular artifact, such as a model. ``save_fn`` is called with a path that doesn't exist yet."""
        self._version.attachments[name] = self._new_folder(_ATTACHMENTS_DIR)
        save_fn(self.attachment(name))

    def detach(self, name: str) -> None:
        self._version.attachments.pop(name, None)

    def attachment(self, name: str) -> str | None:
        folder = self._version.attachments.get(name)
        return folder and f"{self.folder}/{folder}/{name}"

    def superseded(self) -> list[str]:
        """List the directories that the current version doesn't reference. Call only while no job is writing."""
        active_dirs = {
            folder for name in self.table_names for folder in self.folders(name)
        }
        active_dirs |= {
            f"{self.folder}/{folder}" for folder in self._version.attachments.values()
        }
        active_partition_parents = {
            folder.rpartition("/part=")[0] for folder in active_dirs
        }
        incremental_tables = (
            name
            for name, entry in self._version.tables.items()
            if "staged" not in entry
        )
        staged_and_replaced_dirs = (
            f"{base_dir}/{name}"
            for base_dir in (_STAGING_DIR, _REPLACED_DIR)
            for name in self._at(base_dir).names()
        )
        candidate_dirs = []
        for parent in (
            *incremental_tables,
            *staged_and_replaced_dirs,
            _ATTACHMENTS_DIR,
        ):
            for version_dir in (
                f"{parent}/{name}" for name in self._at(parent).names()
            ):
                child_names = (
                    self._at(version_dir).names()
                    if f"{self.folder}/{version_dir}" in active_partition_parents
                    else ()
                )
                candidate_dirs += [
                    f"{version_dir}/{child}"
                    for child in child_names
                    if child.startswith("part=")
                ] or [version_dir]
        return sorted(
            {f"{self.folder}/{folder}" for folder in candidate_dirs} - active_dirs
        )

    def _waiting(self, name: str) -> str | None:
        staging_dir = self._version.tables[name].get("staged")
        return staging_dir if staging_dir and self._at(staging_dir).exists() else None

    def _at(self, path: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.folder}/{path}")

    def _listed(self, table: TableSpec) -> dict[str, int]:
        return self._version.tables.get(table.name, {}).get("folders", {})

    def _new_folder(self, name: str) -> str:
        return f"{name}/v{self._version.number}-{uuid.uuid4().hex[:12]}"

    def _record(
        self, name: str, rows: DataFrame, folders: dict[str, int], file_format: str
    ) -> None:
        self._version.tables[name] = {
            "format": file_format,
            "schema": rows.schema.jsonValue(),
            "folders": folders,
        }
