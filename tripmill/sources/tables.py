"""Tables with atomic commits, built on Spark's plain file-based tables and views.

Overwriting a file-based table in place leaves it unreadable if the write fails. Instead, each write goes to a new
directory. Only completed writes are added to an external table, and the public name is a view that is then repointed
at it. Files are never modified or deleted. The commit point is the final step, which writes the snapshot (also called
a release) to a commit log next to the data. A session whose catalog entry is stale or missing restores it from that
log on first use. Each table assumes a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.catalog import Table as CatalogEntry

from tripmill.session import overriding
from tripmill.sources import storage
from tripmill.sources.datasets import literal_path

# Partition column holding the number of the snapshot that added each row. Not exposed by the public view.
_RELEASE_COLUMN = "added_in_release"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_WRITE_SETTINGS = {
    # These two settings let AQE split a skewed partition across many tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Opening a file has a fixed cost, so even small partitions are worth writing in parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32KB",
    # In a large write, most tasks write one partition and can skip the sort. A task sorts only if it hits a second one.
    "spark.sql.maxConcurrentOutputFileWriters": 2,
}

Partition = tuple[str | None, ...]


class PartitionDirectory(NamedTuple):
    """The files that one write added to one partition. ``path`` is relative to the table's location."""

    release: int
    path: str

    @property
    def partition(self) -> Partition:
        values = (
            unquote(segment.partition("=")[2]) for segment in self.path.split("/")[1:]
        )
        return tuple(None if value == _NULL_PARTITION else value for value in values)


@dataclass(frozen=True)
class Snapshot:
    """A committed version of a table. Append-only snapshots share an external table."""

    number: int
    columns: dict[str, str]
    partition_by: list[str]
    folders: list[PartitionDirectory]
    properties: dict
    external_table: str
    earlier_external_table: str | None
    file_format: str = "parquet"

    @classmethod
    def from_record(cls, record: dict) -> Snapshot:
        return cls(
            **record
            | {
                "folders": [
                    PartitionDirectory(*directory) for directory in record["folders"]
                ]
            }
        )

    @property
    def partitions(self) -> set[Partition]:
        return {directory.partition for directory in self.folders}


@dataclass(frozen=True)
class SnapshotDiff:
    """The changes between two snapshots of a table. ``earlier`` is None when diffing from before the first commit."""

    table: Table
    earlier: Snapshot | None
    current: Snapshot

    @property
    def extended(self) -> set[Partition]:
        """The partitions with added rows."""
        previous_dirs = set(self.earlier.folders if self.earlier else ())
        return {
            directory.partition
            for directory in self.current.folders
            if directory not in previous_dirs
        }

    @property
    def withdrawn(self) -> set[Partition]:
        """The partitions with removed rows."""
        return {directory.partition for directory in self._dropped}

    @property
    def new_rows(self) -> DataFrame:
        return _read_snapshot(
            self.table.spark,
            self.current,
            after=self.earlier.number if self.earlier else 0,
        )

    @cached_property
    def old_rows(self) -> DataFrame | None:
        """The removed rows, without partition columns. None if there are none or their files no longer exist."""
        paths = [
            f"{self.table.location}/{directory.path}" for directory in self._dropped
        ]
        if not paths or not all(map(storage.exists, paths)):
            return None
        columns = self.earlier.columns
        partition_by = self.earlier.partition_by
        schema = _format_columns_ddl(
            {name: dtype for name, dtype in columns.items() if name not in partition_by}
        )
        return self.table.spark.read.load(
            list(map(literal_path, paths)), self.earlier.file_format, schema
        )

    @property
    def _dropped(self) -> set[PartitionDirectory]:
        return set(self.earlier.folders if self.earlier else ()) - set(
            self.current.folders
        )


@dataclass(frozen=True)
class Table:
    """A versioned table. ``file_format`` applies when the table is replaced; appends use the existing format."""

    spark: SparkSession
    name: str
    location: str
    file_format: str = "parquet"

    def release(self) -> Snapshot | None:
        """Return the current snapshot, or None before the first commit."""
        record = self._releases.last()
        return Snapshot.from_record(record) if record else None

    def published(self) -> Snapshot:
        """Return the current snapshot, or raise ``LookupError`` if there is none."""
        if current := self.release():
            return current
        raise LookupError(f"{self.name} has not been published at {self.location}")

    def release_number(self) -> int:
        """Return the current snapshot number, which starts at 0 and increases with every commit."""
        return self._releases.last_number()

    def properties(self) -> dict:
        """Return the properties that jobs set on the current snapshot. They are committed atomically with the data."""
        current = self.release()
        return current.properties if current else {}

    def read(self) -> DataFrame:
        """Read the table by its public name. Also works for any other table or view with that name.

        The result is pinned to the current snapshot and remains valid through one replacement of the table.
        """
        self.register()
        return self.spark.table(quote_table_name(self.name))

    def register(self) -> None:
        """Ensure that the public view points to the current snapshot in this session's catalog."""
        if current := self.release():
            self._register(current)

    def changes_since(self, number: int) -> SnapshotDiff:
        current = self.published()
        self._register(current)
        return SnapshotDiff(
            self,
            Snapshot.from_record(self._releases.read(number)) if number else None,
            current,
        )

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        properties: Mapping | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Atomically replace the data, schema and properties. On failure, readers still see the previous snapshot.

        ``check`` validates the written rows before they become visible, and can abort the commit by raising an error.
        """
        current = self.release()
        if (
            current is None
            and (entry := self._catalog_entry())
            and entry.tableType != "VIEW"
        ):
            raise ValueError(
                f"{self.name} is already a table of another kind; publish under another name"
            )
        number = current.number + 1 if current else 1
        self._publish(
            current,
            Snapshot(
                number=number,
                columns=dict(rows.dtypes),
                partition_by=list(partition_by),
                folders=self.write_files(rows, partition_by, number, self.file_format),
                properties=dict(properties or {}),
                file_format=self.file_format,
                **self._new_external_table(current),
            ),
            check,
        )

    def append(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        properties: Mapping | None = None,
    ) -> None:
        """Append rows without reading or rewriting existing data. ``partition_by`` applies only to a new table."""
        if self.release():
            self.replace_partitions(rows, (), properties)
        else:
            self.replace(rows, partition_by, properties)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[Sequence],
        properties: Mapping | None = None,
    ) -> None:
        """Atomically drop the existing rows in ``partitions`` and append ``rows``."""
        current = self.published()
        if dict(rows.dtypes) != current.columns:
            raise ValueError(
                f"{self.name} has the columns {current.columns}, not {dict(rows.dtypes)}"
            )
        dropped = {
            tuple(None if value is None else str(value) for value in values)
            for values in partitions
        }
        retained_dirs = [
            directory
            for directory in current.folders
            if directory.partition not in dropped
        ]
        number = current.number + 1
        self._publish(
            current,
            replace(
                current,
                number=number,
                folders=retained_dirs
                + self.write_files(
                    rows, current.partition_by, number, current.file_format
                ),
                properties=current.properties | dict(properties or {}),
                **(
                    self._new_external_table(current)
                    if retained_dirs != current.folders
                    else {}
                ),
            ),
        )

    def set_properties(self, properties: Mapping) -> None:
        current = self.published()
        merged = current.properties | dict(properties)
        if merged != current.properties:
            self._publish(
                current, replace(current, number=current.number + 1, properties=merged)
            )

    def write_files(
        self,
        rows: DataFrame,
        partition_by: Sequence[str],
        number: int,
        file_format: str,
    ) -> list[PartitionDirectory]:
        """Stage rows in a new directory. They are not visible to readers until a snapshot references it."""
        path = f"write-{number}-{uuid.uuid4().hex[:8]}"
        with overriding(rows.sparkSession, _WRITE_SETTINGS if partition_by else {}):
            rows.write.partitionBy(*partition_by).save(
                f"{self.location}/{path}", file_format
            )
        return [
            PartitionDirectory(number, leaf)
            for leaf in self._folders_below(path, partition_by)
        ]

    @property
    def _releases(self) -> storage.Journal:
        return storage.Journal(f"{self.location}/_releases")

    def _folders_below(self, path: str, partition_by: Sequence[str]) -> list[str]:
        paths = [path]
        for column in partition_by:
            paths = [
                f"{parent}/{entry.base_name}"
                for parent in paths
                for entry in storage.list_directory(f"{self.location}/{parent}")
                if entry.base_name.startswith(f"{column}=")
            ]
        return sorted(paths)

    def _new_external_table(self, current: Snapshot | None) -> dict[str, str | None]:
        return {
            "external_table": f"{self.name}__{uuid.uuid4().hex[:8]}",
            "earlier_external_table": current.external_table if current else None,
        }

    def _publish(
        self,
        current: Snapshot | None,
        snapshot: Snapshot,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        last_registered = 0
        if current and current.external_table == snapshot.external_table:
            self._register(current)
            orphans_sql = f"SHOW PARTITIONS {quote_table_name(current.external_table)} PARTITION ({_RELEASE_COLUMN} = {snapshot.number})"
            if self.spark.sql(orphans_sql).first():
                # A failed attempt to commit this snapshot left orphaned partitions, which must not become visible.
                snapshot = replace(snapshot, **self._new_external_table(current))
            else:
                last_registered = current.number
        self._declare(snapshot, last_registered)
        if check:
            check(_read_snapshot(self.spark, snapshot))
        if current and current.earlier_external_table not in (
            None,
            snapshot.earlier_external_table,
        ):
            self.spark.sql(
                f"DROP TABLE IF EXISTS {quote_table_name(current.earlier_external_table)}"
            )
        self._show(snapshot)
        try:
            self._releases.write(snapshot.number, asdict(snapshot))
        except Exception:
            if not self.release():
                self.spark.sql(f"DROP VIEW {quote_table_name(self.name)}")
            self.register()
            raise
        # A concurrent reader may have reverted the view to the previous snapshot just before the commit.
        self._register(snapshot)

    def _register(self, snapshot: Snapshot) -> None:
        if (view_number := self._shown_number(snapshot)) != snapshot.number:
            self._declare(snapshot, view_number)
            self._show(snapshot)

    def _declare(self, snapshot: Snapshot, last_registered: int) -> None:
        """Add partitions newer than snapshot ``last_registered`` to the external table, without affecting readers."""
        external_table = quote_table_name(snapshot.external_table)
        partition_by = [
            quoted(column) for column in (*snapshot.partition_by, _RELEASE_COLUMN)
        ]
        if not last_registered:
            if schema := self.name.rpartition(".")[0]:
                # Dropping a schema deletes its directory, so its location must not be the parent of the table data.
                schema_location = _to_sql_literal(
                    f"{self.location.rpartition('/')[0]}/_schema"
                )
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {quote_table_name(schema)} LOCATION {schema_location}"
                )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {external_table} ({_format_columns_ddl(snapshot.columns)}, {_RELEASE_COLUMN} int) "
                f"USING {snapshot.file_format} PARTITIONED BY ({', '.join(partition_by)}) "
                f"LOCATION {_to_sql_literal(self.location)}"
            )
        clauses = [
            self._partition_clause(directory, partition_by)
            for directory in snapshot.folders
            if directory.release > last_registered
        ]
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def _show(self, snapshot: Snapshot) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quote_table_name(self.name)} "
            f"COMMENT {_to_sql_literal(f'{snapshot.external_table}@{snapshot.number}')} "
            f"AS SELECT {', '.join(map(quoted, snapshot.columns))} FROM {quote_table_name(snapshot.external_table)} "
            f"WHERE {_RELEASE_COLUMN} <= {snapshot.number}"
        )

    def _shown_number(self, snapshot: Snapshot) -> int:
        """Return the public view's snapshot number, or 0 if the view isn't backed by this snapshot's external table."""
        entry = self._catalog_entry()
        external_table, _, number = ((entry and entry.description) or "").rpartition(
            "@"
        )
        return int(number) if external_table == snapshot.external_table else 0

    def _catalog_entry(self) -> CatalogEntry | None:
        catalog = self.spark.catalog
        name = quote_table_name(self.name)
        return catalog.getTable(name) if catalog.tableExists(name) else None

    def _partition_clause(
        self, directory: PartitionDirectory, columns: Sequence[str]
    ) -> str:
        values = map(_to_sql_literal, (*directory.partition, str(directory.release)))
        spec = ", ".join(
            f"{column} = {value}" for column, value in zip(columns, values, strict=True)
        )
        return f"PARTITION ({spec}) LOCATION {_to_sql_literal(f'{self.location}/{directory.path}')}"


def rebalance_by_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to write fewer, larger files. Spark splits any skewed partitions."""
    return rows.hint("rebalance", *partition_by)


def quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def quote_table_name(table_name: str) -> str:
    return ".".join(map(quoted, table_name.split(".")))


def _format_columns_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


def _read_snapshot(
    spark: SparkSession, snapshot: Snapshot, after: int = 0
) -> DataFrame:
    in_range = F.col(_RELEASE_COLUMN).between(after + 1, snapshot.number)
    return (
        spark.table(quote_table_name(snapshot.external_table))
        .where(in_range)
        .select(*map(quoted, snapshot.columns))
    )


def _to_sql_literal(value: str | None) -> str:
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
