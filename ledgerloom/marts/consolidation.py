"""Consolidate branch trial balances into a single bank-wide trial balance."""

from pyspark.sql import DataFrame

from ledgerloom.functions.money import TOTAL_TYPE
from ledgerloom.marts.form_101 import REPORT_KEY
from ledgerloom.operators.frames import summarise
from ledgerloom.operators.merge import latest_per_key
from ledgerloom.operators.validation import LINEAGE_COLUMNS
from ledgerloom.tables import REPORT_MEASURES

# Two sums of this type can be added without Spark reducing the decimal scale.
_COMPONENT_AMOUNT_TYPE = "decimal(37,8)"


def consolidate(report_lines: DataFrame, chart: DataFrame) -> DataFrame:
    """Count the `branches` and sum their latest report lines per period and ledger code.

    The branch is the top-level directory of a line's `file_path`. Because the files are edited by
    hand, totals are recomputed, and chapter and side are looked up in the chart of accounts.
    """
    amount_columns = [
        f"{measure}_{suffix}"
        for measure in REPORT_MEASURES
        for suffix in ("rub", "val")
    ]
    branch_lines = report_lines.selectExpr(
        *REPORT_KEY,
        *LINEAGE_COLUMNS,
        *amount_columns,
        "substring_index(file_path, '/', 1) AS branch",
    )
    sums = summarise(
        latest_per_key(branch_lines, [*REPORT_KEY, "branch"], LINEAGE_COLUMNS),
        REPORT_KEY,
        "count(*) AS branches",
        *(
            f"CAST(coalesce(sum({name}), 0) AS {_COMPONENT_AMOUNT_TYPE}) AS {name}"
            for name in amount_columns
        ),
    )
    chart_versions = chart.selectExpr(
        "string(ledger_account) AS ledger_account",
        "struct(start_date, end_date, chapter, characteristic) AS entry",
    )
    covers_period = "entry.start_date <= from_date AND entry.end_date >= to_date"
    return summarise(
        sums.join(chart_versions, "ledger_account", "left"),
        sums.columns,
        f"max(entry) FILTER (WHERE {covers_period}) AS entry",
    ).selectExpr(
        *sums.columns,
        "entry.chapter",
        "entry.characteristic",
        *(
            f"CAST({name}_rub + {name}_val AS {TOTAL_TYPE}) AS {name}_total"
            for name in REPORT_MEASURES
        ),
    )
