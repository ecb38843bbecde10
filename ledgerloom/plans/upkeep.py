"""Maintenance operations on individual warehouse tables."""

from ledgerloom.plans.audit import audit_step
from ledgerloom.plans.marts import stage_truncate
from ledgerloom.sources.warehouse import Warehouse


def truncate_table(warehouse: Warehouse, table_name: str) -> None:
    """Delete all rows from a table, preserving its schema."""
    with audit_step(warehouse, "truncate") as change:
        stage_truncate(change, warehouse.table(table_name))


def clone_table(warehouse: Warehouse, source_name: str, target_name: str) -> None:
    """Create an empty table with the source table's schema, unless the target already exists."""
    with audit_step(warehouse, "clone"):
        warehouse.create_tables([warehouse.table(source_name).clone(target_name)])


def compact_table(warehouse: Warehouse, table_name: str) -> None:
    """Compact a table fragmented by small appends or updates, such as the audit trail.

    Holds the warehouse lock to block commits from other jobs in this process and prevent lost writes.
    """
    with warehouse.lock, audit_step(warehouse, "compact") as change:
        table = warehouse.table(table_name)
        change.replace(table, warehouse.read(table).hint("rebalance"))
