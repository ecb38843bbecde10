"""Upsert a small set of keys per micro-batch, at a cost that scales with the batch size."""

from pyspark.sql import DataFrame

from ledgerloom.operators.frames import broadcast_if_small, collect_distinct_days
from ledgerloom.periods import from_unix_days
from ledgerloom.sources.scratch import Staged
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import Table

MOST_REVISIONS = 20


class UpsertBatch:
    """Incoming `rows`, already reduced to one per key of `table`, and the matching `stored` rows."""

    def __init__(self, warehouse: Warehouse, table: Table, rows: DataFrame):
        compact_revisions(warehouse, table, at_least=MOST_REVISIONS)
        day_expr = table.day_column or "date(NULL)"
        staged = Staged(
            rows, keys="count(*)", days=f"collect_set(unix_date({day_expr}))"
        )
        self.rows = staged.rows
        self.row_count = staged.figures["keys"]
        self.days = from_unix_days(staged.figures["days"])
        keys = broadcast_if_small(staged.rows.select(*table.key), self.row_count)
        self.stored = warehouse.read(
            table, self.days if table.day_column else None, keys
        )


def compact_revisions(warehouse: Warehouse, table: Table, at_least: int = 1) -> None:
    """Rewrite the affected partitions once `at_least` revisions accumulate, to keep reads fast."""
    if sum(part.is_revision for part in warehouse.parts(table)) < at_least:
        return
    with warehouse.change() as change:
        if table.day_column:
            days = collect_distinct_days(warehouse.revisions(table), table.day_column)
            change.replace_days(table, days, warehouse.read(table, days))
        else:
            change.replace(table, warehouse.read(table))
