"""Recovery drills: inject a job failure, then report the resulting state and how the job resumed."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.controls.audit_trail import FAILED_CONDITION
from ledgerloom.errors import LedgerError, UnknownTableError
from ledgerloom.functions.literals import is_in_days, date_literal
from ledgerloom.functions.money import total_sum
from ledgerloom.operators.frames import from_records, summarise, union_all
from ledgerloom.periods import Period
from ledgerloom.plans import exchange, load, marts
from ledgerloom.queries.workspace import FIRST_WORKING_DAY, QUARTER, Workspace
from ledgerloom.sources.parts import WRITE, Part
from ledgerloom.sources.scratch import observe
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import ACCOUNTS, AUDIT_LOG, BALANCES, DETAIL_TABLES, Table

_FIRST_BACKFILL_PERIOD = Period(QUARTER.first, date(2018, 2, 14))


class InjectedFailure(LedgerError):
    """Raised deliberately to simulate a failure in a recovery drill."""

    sql_state = "57014"


class FaultInjectingWarehouse(Warehouse):
    """A warehouse at the same location whose writes to `table` fail, leaving uncommitted files.

    With `after`, only writes containing later days fail, after writing rows through the next day.
    """

    def __init__(self, warehouse: Warehouse, table: Table, after: date | None = None):
        super().__init__(warehouse.spark, warehouse.location)
        self._doomed_table, self._after = table, after

    def write_parts(self, table: Table, df: DataFrame, kind: str = WRITE) -> list[Part]:
        if table != self._doomed_table:
            return super().write_parts(table, df, kind)
        if self._after:
            days_past_cutoff = (
                f"datediff({table.day_column}, {date_literal(self._after)})"
            )
            df, observation = observe(df, later=f"count_if({days_past_cutoff} > 0)")
            df = df.filter(f"({days_past_cutoff} > 1) IS NOT TRUE")
        parts = super().write_parts(table, df, kind)
        if self._after is None or observation.get["later"]:
            raise InjectedFailure(f"stopped while writing {table.full_name}")
        return parts


def load_detail_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the detail load at the accounts table, rerun it and report the outcome per table."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse()
    delivery_folder = workspace.delivery()
    with suppress(InjectedFailure):
        load.load_detail_layer(
            FaultInjectingWarehouse(warehouse, ACCOUNTS), delivery_folder
        )
    state_at_failure = warehouse.reopened()
    resumed = warehouse.reopened()
    load.load_detail_layer(resumed, delivery_folder)

    runs = [
        {
            "table_name": table.name,
            "log_message": load.get_load_step_name(table),
            "finished_in_run": (
                1 if table.name in load.get_completed_tables(state_at_failure) else 2
            ),
        }
        for table in DETAIL_TABLES
    ]
    audit_counts = summarise(
        resumed.read(AUDIT_LOG),
        ["log_message"],
        f"count_if(NOT {FAILED_CONDITION}) AS success_audits",
        f"count_if({FAILED_CONDITION}) AS failure_audits",
    )
    schema = "table_name string, log_message string, finished_in_run int"
    return (
        state_at_failure.sizes(DETAIL_TABLES, "rows_at_stop")
        .join(resumed.sizes(DETAIL_TABLES, "rows_after"), "table_name")
        .join(
            from_records(spark, runs, schema).join(audit_counts, "log_message"),
            "table_name",
        )
        .drop("log_message")
    )


def balance_backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the quarter's balance backfill after 14 February, resume it and return daily totals."""
    warehouse = Workspace(spark, data_dir).warehouse()
    marts.seed_balances(warehouse, QUARTER.eve)
    marts.fill_turnover(warehouse, QUARTER.first, QUARTER.last)
    backfill_args = (QUARTER.first, QUARTER.last, len(_FIRST_BACKFILL_PERIOD.days()))
    with suppress(InjectedFailure):
        marts.fill_balances(
            FaultInjectingWarehouse(warehouse, BALANCES, _FIRST_BACKFILL_PERIOD.last),
            *backfill_args,
        )
    resumed = warehouse.reopened()
    parts_at_failure = set(resumed.parts(BALANCES))
    marts.fill_balances(resumed, *backfill_args)

    first_run_days = [
        date.fromisoformat(part.day)
        for part in resumed.parts(BALANCES)
        if part in parts_at_failure
    ]
    return summarise(
        resumed.read(BALANCES),
        ["on_date"],
        "count(*) AS accounts",
        f"{total_sum('balance_out_rub')} AS balance_out_rub",
        f"IF({is_in_days('on_date', first_run_days)}, 1, 2) AS written_by_run",
    )


def audited_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a four-step pipeline that fails at the third step and return the audit rows it wrote."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse((*DETAIL_TABLES, AUDIT_LOG))
    steps = (
        lambda: marts.seed_balances(warehouse, QUARTER.eve),
        lambda: marts.fill_turnover(warehouse, FIRST_WORKING_DAY),
        lambda: exchange.export_table(
            warehouse, "dm.no_such_table", workspace.folder / "out.csv"
        ),
        lambda: marts.fill_balances(warehouse, QUARTER.first),
    )
    new_entries = []
    with suppress(UnknownTableError):
        for step_no, step in enumerate(steps, 1):
            log_before = warehouse.read(AUDIT_LOG)
            try:
                step()
            finally:
                log_after = warehouse.read(AUDIT_LOG)
                new_entries.append(
                    log_after.join(log_before, "log_id", "left_anti").selectExpr(
                        f"{step_no} AS step_no",
                        "log_message",
                        "log_err_code IS NOT NULL AS has_err_code",
                        "log_err_msg IS NOT NULL AS has_err_msg",
                        "(log_end_time >= log_start_time) IS TRUE AS times_ordered",
                        f"{log_after.count()}L AS audit_rows",
                    )
                )
    return union_all(new_entries)
