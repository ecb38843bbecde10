"""Audit log reports: step history, step statistics and failure streaks."""

from pyspark.sql import DataFrame

from ledgerloom.operators.frames import summarise
from ledgerloom.operators.ordering import (
    RunningTotal,
    with_position,
    with_running_totals,
)
from ledgerloom.tables import AUDIT_LOG

FAILED_CONDITION = "(log_err_code IS NOT NULL OR log_err_msg IS NOT NULL)"
_DURATION_MICROS_EXPR = "unix_micros(log_end_time) - unix_micros(log_start_time)"
_TIME_ORDER = ["log_start_time", "log_id"]


def utc_date(timestamp_expr: str) -> str:
    """Return a SQL expression for a timestamp's UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_expr}) / 86400)))"


def build_step_history(audit_log: DataFrame) -> DataFrame:
    """Number the logged steps chronologically and add their duration and failure status."""
    return with_position(audit_log, _TIME_ORDER).selectExpr(
        "log_id",
        "position",
        *AUDIT_LOG.columns[1:],
        f"{_DURATION_MICROS_EXPR} AS duration_us",
        f"{FAILED_CONDITION} AS failed",
    )


def compute_step_statistics(audit_log: DataFrame) -> DataFrame:
    """Compute run counts, failure counts and duration statistics per UTC date and step.

    Durations exclude failed runs and rows that end before they start. The median is exact.
    """
    group_keys = ["run_date", "log_message"]
    step_runs = audit_log.selectExpr(
        f"{utc_date('log_start_time')} AS run_date",
        "log_message",
        f"{FAILED_CONDITION} AS failed",
        f"IF({FAILED_CONDITION} OR log_end_time < log_start_time, NULL, {_DURATION_MICROS_EXPR}) AS duration",
    )
    totals = summarise(
        step_runs,
        group_keys,
        "count(*) AS runs",
        "count_if(failed) AS failures",
        "sum(duration) AS total_us",
        "max(duration) AS max_us",
        "(count(duration) + 1) DIV 2 AS place",
    )
    ranked_durations = with_running_totals(
        step_runs.filter("duration IS NOT NULL").drop("failed"),
        [*group_keys, "duration"],
        RunningTotal("place", "1", group_keys),
    )
    return totals.join(ranked_durations, [*group_keys, "place"], "left").selectExpr(
        *group_keys, "runs", "failures", "total_us", "duration AS median_us", "max_us"
    )


def find_failure_streaks(audit_log: DataFrame) -> DataFrame:
    """Find each step's consecutive failures and the end time of the next successful run.

    Rows are grouped by their count of prior successes, which is the same for a failure streak and
    the success that ends it.
    """
    outcomes = audit_log.selectExpr(
        "* EXCEPT (log_err_msg)", f"{FAILED_CONDITION} AS failed"
    )
    with_success_counts = with_running_totals(
        outcomes,
        ["log_message", *_TIME_ORDER],
        RunningTotal("successes", "IF(failed, 0, 1)", ["log_message"]),
    )
    return (
        summarise(
            with_success_counts,
            ["log_message", "successes - IF(failed, 0, 1) AS successes_before"],
            "min(struct(log_start_time, log_id, log_err_code)) AS first",
            "count_if(failed) AS failures",
            "max(IF(failed, NULL, log_end_time)) AS recovered_at",
        )
        .filter("failures > 0")
        .selectExpr(
            "log_message",
            "first.log_id AS first_log_id",
            "first.log_start_time AS failed_from",
            "first.log_err_code AS first_err_code",
            "failures",
            "recovered_at",
        )
    )
