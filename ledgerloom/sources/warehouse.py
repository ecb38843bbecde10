"""A warehouse of Parquet tables with atomic write-then-publish commits.

Overwriting a Parquet table in place deletes the old rows before the new ones are durable, and
isn't atomic across tables. Instead, Spark always writes to a new directory, then a small manifest
listing each table's current directories is replaced. Until then, readers see the previous snapshot.
Job progress is stored in the same manifest, so it stays consistent with the data after a crash.

    <location>/_current.json
    <location>/dm/dm_account_balance_f/write_id=<id>/on_date=2018-01-09/part-*.parquet

Only one process may write to a warehouse at a time.
"""

from __future__ import annotations

import copy
import hashlib
import json
import threading
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.errors import UnknownTableError
from ledgerloom.functions.literals import is_in_days
from ledgerloom.operators.frames import collect_distinct_days, union_all
from ledgerloom.operators.merge import latest_per_key
from ledgerloom.sources import sql_views
from ledgerloom.sources.filesystem import (
    ZSTD_OPTIONS,
    NO_SUCCESS_MARKER_OPTIONS,
    Location,
    limit_listing_parallelism,
)
from ledgerloom.sources.parts import (
    REVISION,
    REVISION_SCHEMA,
    WRITE,
    Part,
    generate_part_name,
    apply_revisions_sql,
    group_parts_by_layout,
)
from ledgerloom.sources.scratch import observe
from ledgerloom.tables import (
    AUDIT_LOG,
    DECLARED_TABLES,
    STANDARD_TABLES,
    Table,
    derive_table,
)

BULK_ROWS = 1_000_000

_FEW_DAYS = 3
_MAX_BULK_DAYS = 92
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def is_bulk(row_count: int, day_count: int) -> bool:
    """Return whether to write without a shuffle, producing one file per task per day.

    Fewer rows or more days would produce small files, so those writes repartition by day first.
    """
    return row_count >= BULK_ROWS and day_count <= _MAX_BULK_DAYS


class Warehouse:
    """A snapshot of the tables at a location, as of this instance's last refresh or commit."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = Location(spark, location)
        self.lock = threading.RLock()
        self._pointer = self.location / "_current.json"
        self._current = self._published()

    def reopened(self) -> Warehouse:
        """Return a new instance at the latest committed snapshot."""
        return Warehouse(self.spark, self.location)

    def create_tables(self, tables: Collection[Table] = STANDARD_TABLES) -> None:
        """Create any missing tables as empty tables with their defined schemas."""
        with self.change() as change:
            for table in tables:
                if not self.has(table.full_name):
                    change.truncate(table)

    def expose(self) -> None:
        """Register each table as the SQL view `namespace.name`, replacing another warehouse's.

        The views are refreshed on every subsequent commit in this session.
        """
        sql_views.reset_views(self.spark, str(self.location))
        self._define_views(self._current["tables"])

    def tables(self) -> list[Table]:
        """Return all table definitions."""
        return [self.table(name) for name in self._current["tables"]]

    def table(self, name: str) -> Table:
        """Look up a table definition by `namespace.name` or an unambiguous unqualified name.

        If the library doesn't declare the table, its schema is inferred from its Parquet files.
        """
        matches = self._named(name)
        if len(matches) != 1:
            match_description = "several tables" if matches else "no table"
            raise UnknownTableError(
                f"{self.location} has {match_description} named {name}"
            )
        if declared := DECLARED_TABLES.get(matches[0]):
            return declared
        stub = Table(*matches[0].rsplit(".", 1), fields=())
        return derive_table(
            stub, self._load(stub, self.parts(stub)[:1]).drop(WRITE).dtypes
        )

    def has(self, name: str) -> bool:
        """Return whether a table with this qualified or unqualified name exists."""
        return bool(self._named(name))

    def parts(self, table: Table) -> list[Part]:
        """Return the table's data directories, or an empty list if it was never written."""
        return [Part(path) for path in self._current["tables"].get(table.full_name, [])]

    def version(self, *tables: Table) -> str:
        """Return a hash that changes whenever any of the given tables is written."""
        return hashlib.sha256(
            str([self.parts(table) for table in tables]).encode()
        ).hexdigest()

    def days(self, table: Table) -> list[date]:
        """Return the sorted dates for which a partitioned table has rows."""
        days = {part.day for part in self.parts(table)}
        if None in days:
            return collect_distinct_days(self.read(table), table.day_column)
        return sorted(map(date.fromisoformat, days - {_NULL_PARTITION}))

    def progress(self, job: str):
        """Return the value `job` last saved with `Change.record_progress`, or None."""
        return copy.deepcopy(self._current["progress"].get(job))

    def read(
        self,
        table: Table | str,
        days: Collection[date] | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered by day or key. Later commits don't affect the result."""
        table = self.table(table) if isinstance(table, str) else table
        parts = self.parts(table)
        if days is not None:
            selected_days = {None, *(day.isoformat() for day in days)}
            parts = [part for part in parts if part.day in selected_days]

        def apply_filters(rows: DataFrame) -> DataFrame:
            if days is not None:
                rows = rows.filter(is_in_days(table.day_column, days))
            if keys is not None:
                rows = rows.join(keys, list(table.key), "left_semi").select(
                    *rows.columns
                )
            return rows

        rows = apply_filters(
            self._scan(table, [part for part in parts if not part.is_revision])
        )
        if (revisions := self.revisions(table)) is None:
            return rows
        query = apply_revisions_sql(table, "{rows}", "{revisions}")
        return self.spark.sql(query, rows=rows, revisions=apply_filters(revisions))

    def revisions(self, table: Table) -> DataFrame | None:
        """Return the rows written by `Change.revise` since the last table rewrite, or None."""
        parts = [part for part in self.parts(table) if part.is_revision]
        schema = f"{table.ddl}, {REVISION_SCHEMA}"
        return self._load(table, parts, schema).drop(REVISION) if parts else None

    def sizes(self, tables: Collection[Table], name: str = "rows") -> DataFrame:
        """Return each table's `table_name` and its current row count, aliased as `name`."""
        return union_all(
            self.read(table).selectExpr(
                f"'{table.name}' AS table_name", f"count(*) AS {name}"
            )
            for table in tables
        )

    def folder(self, table: Table) -> str:
        """Return the table's base directory."""
        return f"{self.location}/{table.namespace}/{table.name}"

    def unused_folders(self) -> list[str]:
        """List data directories that no table references, for cleanup by a retention job."""
        unreferenced = []
        for table in self.tables():
            in_use = {part.path.partition("/")[0] for part in self.parts(table)}
            folders = Location(self.spark, self.folder(table)).names(
                f"{{{WRITE},{REVISION}}}=*"
            )
            unreferenced += [
                f"{self.folder(table)}/{name}" for name in folders if name not in in_use
            ]
        return unreferenced

    def change(self) -> Change:
        """Begin a transaction. As a context manager, it commits unless the block raises."""
        return Change(self)

    def write_parts(
        self, table: Table, rows: DataFrame, kind: str = WRITE
    ) -> list[Part]:
        """Write rows matching the table's schema to a new, uncommitted directory."""
        name = generate_part_name(kind)
        target = f"{self.folder(table)}/{name}"
        writer = rows.write.options(**NO_SUCCESS_MARKER_OPTIONS, **ZSTD_OPTIONS)
        if not table.day_column or kind == REVISION:
            writer.parquet(target)
            return [Part(name)]
        writer.partitionBy(table.day_column).parquet(target)
        folders = Location(self.spark, target).names(f"{table.day_column}=*")
        return [Part(f"{name}/{folder}") for folder in folders] or self._without_rows(
            table
        )

    def log(self, row: DataFrame) -> None:
        """Append a row to the audit log's current directory. Adding one file needs no commit."""
        with self.lock:
            self._current = self._published()
            if managed_parts := [
                part for part in self.parts(AUDIT_LOG) if not part.attached
            ]:
                target = f"{self.folder(AUDIT_LOG)}/{managed_parts[-1].path}"
                row.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
                    target, mode="append"
                )
            else:
                with self.change() as change:
                    change.append(AUDIT_LOG, row)

    def after(self, change: Change) -> Warehouse:
        """Return a snapshot with `change` applied, so a transaction can read its own writes."""
        snapshot = copy.copy(self)
        snapshot._current = change.applied_to(self._current)
        return snapshot

    def publish(self, change: Change) -> None:
        """Commit all writes in `change` atomically."""
        if not change.edits:
            return
        with self.lock:
            old_manifest = self._published()
            new_manifest = change.applied_to(old_manifest)
            self._pointer.overwrite(json.dumps(new_manifest).encode())
            self._current = new_manifest
            if sql_views.get_registered_location(self.spark) == str(self.location):
                old = old_manifest["tables"]
                new = new_manifest["tables"]
                self._define_views([name for name in new if new[name] != old.get(name)])

    def _published(self) -> dict:
        if not self._pointer.exists():
            return {"tables": {}, "progress": {}}
        return json.loads(self._pointer.read_bytes())

    def _named(self, name: str) -> list[str]:
        return [
            fqn for fqn in self._current["tables"] if name in (fqn, fqn.split(".")[-1])
        ]

    def _define_views(self, names: Collection[str]) -> None:
        for table in map(self.table, names):
            sql_views.define_view(
                self.spark, table, self.folder(table), self.parts(table)
            )

    def _scan(self, table: Table, parts: list[Part]) -> DataFrame:
        if not parts:
            return self.spark.sql(sql_views.empty_table_sql(table))
        columns = [f"`{name}`" for name in table.columns]
        scans = (
            self._load(table, group, table.ddl)
            for group in group_parts_by_layout(parts)
        )
        return union_all(scan.selectExpr(*columns) for scan in scans)

    def _load(
        self, table: Table, parts: list[Part], schema: str | None = None
    ) -> DataFrame:
        if parts[0].attached:
            return self.spark.read.load(parts[0].path, "parquet", schema)
        # Spark treats scans of the same paths as identical, so glob the audit log's files
        # because its directory is appended to in place.
        folder = self.folder(table)
        file_glob = "/part-*" if table == AUDIT_LOG else ""
        with limit_listing_parallelism(self.spark):
            paths = [f"{folder}/{part.path}{file_glob}" for part in parts]
            return self.spark.read.load(paths, "parquet", schema, basePath=folder)

    def _without_rows(self, table: Table) -> list[Part]:
        """Return an empty table's parts: none if declared, otherwise a new schema-only part."""
        if table.full_name in DECLARED_TABLES:
            return []
        name = generate_part_name(WRITE)
        self._scan(table, []).write.parquet(f"{self.folder(table)}/{name}")
        return [Part(name)]


class Change:
    """A transaction whose writes run eagerly but become visible together on commit.

    Extra keyword arguments to `replace` and `replace_days` define aggregate metrics, which are
    observed during the write and returned. `bulk` skips the shuffle; see `is_bulk`.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.edits: list[Callable[[dict], None]] = []

    def __enter__(self) -> Change:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            self.warehouse.publish(self)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows, matching columns by name and filling missing columns with null."""
        self._write(table, _repartition_by_day(rows, table), keep=lambda part: True)

    def replace(
        self, table: Table, rows: DataFrame, bulk: bool = False, **metrics: str
    ) -> dict:
        """Overwrite the entire table with `rows`."""
        output_df = rows if bulk else _repartition_by_day(rows, table)
        return self._write(table, output_df, lambda part: False, **metrics)

    def replace_days(
        self,
        table: Table,
        days: Collection[date],
        rows: DataFrame,
        bulk: bool = False,
        **metrics: str,
    ) -> dict:
        """Overwrite the partitions for `days` with `rows`, clearing any that have no new rows.

        Other days aren't rewritten, except for a one-time rewrite of unpartitioned attached files.
        """
        if not table.day_column:
            raise ValueError(f"{table.full_name} isn't partitioned by day")
        warehouse = self.warehouse.after(self)
        replaced_days = {None, *(day.isoformat() for day in days)}
        is_retained = f"({is_in_days(table.day_column, days)}) IS NOT TRUE"
        if unpartitioned := [
            p for p in warehouse.parts(table) if p.day is None and not p.is_revision
        ]:
            retained_df = warehouse._scan(table, unpartitioned).filter(is_retained)
            row_counts = (
                retained_df.groupBy(table.day_column).count().select("count").collect()
            )
            rows = union_all([rows, retained_df])
            bulk = is_bulk(
                sum(count for (count,) in row_counts), len(row_counts) + len(days)
            )
        if not bulk and (unpartitioned or len(days) > _FEW_DAYS):
            rows = _repartition_by_day(rows, table)
        observed = self._write(
            table, rows, lambda part: part.day not in replaced_days, **metrics
        )
        if (revisions := warehouse.revisions(table)) is not None:
            remaining_df = latest_per_key(
                revisions.filter(is_retained), table.key, ["_revision"]
            )
            if not remaining_df.isEmpty():
                self._write_revision(table, remaining_df, "_removed", 0)
        return observed

    def revise(
        self, table: Table, rows: DataFrame, removed: str = "false"
    ) -> DataFrame:
        """Upsert rows by key, or delete them where `removed` is true, writing only those keys.

        `rows` must have one row per key. Revisions are merged on read until the table is rewritten.
        Returns a scan of the written rows so that callers can reuse them without recomputation.
        """
        revision_no = sum(
            part.is_revision for part in self.warehouse.after(self).parts(table)
        )
        return self.warehouse._scan(
            table, self._write_revision(table, rows, removed, revision_no)
        )

    def truncate(self, table: Table) -> None:
        """Remove all rows from the table, preserving its schema."""
        self._set_parts(table, self.warehouse._without_rows(table))

    def attach(self, table: Table, path: str) -> None:
        """Point the table at existing Parquet files without copying or modifying them."""
        self._set_parts(table, [Part(str(Location(self.warehouse.spark, path)))])

    def include(self, other: Change) -> None:
        """Add the writes of a separately prepared transaction to this one."""
        self.edits += other.edits

    def record_progress(self, job: str, progress) -> None:
        """Save JSON-serializable progress for a later run of `job`, or clear it if None."""

        def update_manifest(manifest: dict) -> None:
            manifest["progress"].pop(job, None)
            if progress is not None:
                manifest["progress"][job] = copy.deepcopy(progress)

        self.edits.append(update_manifest)

    def applied_to(self, manifest: dict) -> dict:
        new_manifest = copy.deepcopy(manifest)
        for edit in self.edits:
            edit(new_manifest)
        return new_manifest

    def _write(
        self, table: Table, rows: DataFrame, keep: Callable, **metrics: str
    ) -> dict:
        rows, observation = observe(rows, **metrics) if metrics else (rows, None)
        new_parts = self.warehouse.write_parts(
            table, rows.selectExpr(*_build_cast_exprs(rows, table))
        )
        self._set_parts(table, new_parts, keep)
        return observation.get if observation else {}

    def _write_revision(
        self, table: Table, rows: DataFrame, removed: str, revision_no: int
    ) -> list[Part]:
        metadata_exprs = (
            f"{revision_no} AS _revision",
            f"({removed}) IS TRUE AS _removed",
        )
        revision_df = rows.selectExpr(*_build_cast_exprs(rows, table), *metadata_exprs)
        new_parts = self.warehouse.write_parts(table, revision_df, REVISION)
        self._set_parts(table, new_parts, lambda _: True)
        return new_parts

    def _set_parts(
        self, table: Table, new_parts: list[Part], keep=lambda part: False
    ) -> None:
        def update_manifest(manifest: dict) -> None:
            retained = filter(
                keep, map(Part, manifest["tables"].get(table.full_name, []))
            )
            manifest["tables"][table.full_name] = [
                part.path for part in (*retained, *new_parts)
            ]

        self.edits.append(update_manifest)


def _repartition_by_day(rows: DataFrame, table: Table) -> DataFrame:
    """Rebalance by day to avoid one file per task per day. Skewed days are split across tasks."""
    return (
        rows.hint("rebalance", table.day_column)
        if table.day_column in rows.columns
        else rows
    )


def _build_cast_exprs(rows: DataFrame, table: Table) -> list[str]:
    quoted = {name: f"`{name}`" for name in rows.columns}
    return [
        f"CAST({quoted.get(f.name, 'NULL')} AS {f.type}) AS `{f.name}`"
        for f in table.fields
    ]
