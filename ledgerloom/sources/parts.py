"""The data folders (parts) of a stored table, and the logic for merging them on read."""

import uuid
from collections.abc import Iterable
from datetime import UTC, datetime
from typing import NamedTuple

from ledgerloom.tables import Table

WRITE, REVISION = "write_id", "revision_id"
REVISION_SCHEMA = "_revision int, _removed boolean"


class Part(NamedTuple):
    """A folder relative to the table root, or the full path of attached external files."""

    path: str

    @property
    def attached(self) -> bool:
        return not self.path.startswith((WRITE, REVISION))

    @property
    def is_revision(self) -> bool:
        return self.path.startswith(REVISION)

    @property
    def day(self) -> str | None:
        """The folder's partition value as written by Spark, or None if it may contain any day."""
        return (
            None
            if self.attached
            else self.path.partition("/")[2].partition("=")[2] or None
        )


def generate_part_name(kind: str) -> str:
    return f"{kind}={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def group_parts_by_layout(parts: Iterable[Part]) -> list[list[Part]]:
    """Group parts that share the same folder layout."""
    groups = {}
    for part in parts:
        groups.setdefault(part.path if part.attached else part.day is None, []).append(
            part
        )
    return list(groups.values())


def apply_revisions_sql(
    table: Table, base_relation: str, revisions_relation: str
) -> str:
    """Build a query that applies each key's latest revision to the base as an upsert or delete."""
    key = ", ".join(table.key)
    columns = ", ".join(table.columns)
    value_columns = [column for column in table.columns if column not in table.key]
    latest_values_sql = ", ".join(
        f"max_by({name}, _revision) AS {name}" for name in [*value_columns, "_removed"]
    )
    return f"""
        SELECT {columns} FROM {base_relation} LEFT ANTI JOIN {revisions_relation} USING ({key})
        UNION ALL
        SELECT {columns} FROM (SELECT {key}, {latest_values_sql} FROM {revisions_relation} GROUP BY {key})
        WHERE NOT _removed
    """
