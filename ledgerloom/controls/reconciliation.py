"""Reconciliation of balances and trial balances against expected values or earlier versions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.accounts import ASSET, LIABILITY
from ledgerloom.functions.literals import date_literal
from ledgerloom.functions.money import to_roubles, to_money, money_sum
from ledgerloom.marts import balances
from ledgerloom.marts.books import Books
from ledgerloom.marts.dimensions import with_rate
from ledgerloom.marts.form_101 import REPORT_KEY, form_101, get_reporting_versions
from ledgerloom.operators.amounts import pack_decimals, unpacked
from ledgerloom.operators.frames import summarise, tasks_for, union_all
from ledgerloom.operators.merge import build_key_filter
from ledgerloom.operators.versions import END, START, point_in_time_join
from ledgerloom.periods import ONE_DAY, Period
from ledgerloom.tables import BALANCE_AMOUNTS, BALANCES, REPORT_MEASURES

# Net effect of a report row's turnover on its balance; null if its side is unknown.
_NET_TURNOVER_EXPR = (
    f"CASE characteristic WHEN '{ASSET}' THEN turn_deb_total - turn_cre_total"
    f" WHEN '{LIABILITY}' THEN turn_cre_total - turn_deb_total END"
)


def reconcile_snapshots(snapshots: DataFrame, balance_spans: DataFrame) -> DataFrame:
    """Compare each source snapshot with the balance computed from postings for the same date."""
    reported = snapshots.selectExpr(
        "on_date", "account_rk", "balance_out AS snapshot_balance"
    )
    computed = balance_spans.selectExpr(
        "account_rk", "valid_from", "valid_to", "balance_out AS computed_balance"
    )
    return point_in_time_join(
        reported, computed, "account_rk", keep_unmatched=True
    ).selectExpr(
        "*",
        f"{to_money('snapshot_balance - computed_balance')} AS difference",
        "CASE WHEN computed_balance IS NULL THEN 'no_balance'"
        " WHEN snapshot_balance IS NULL THEN 'null_snapshot'"
        " WHEN snapshot_balance = computed_balance THEN 'match' ELSE 'mismatch' END AS status",
    )


def find_orphaned_opening_balances(
    snapshots: DataFrame, accounts: DataFrame, opening_day: date
) -> DataFrame:
    """Return the opening snapshots that are not carried forward, with the reason.

    The account is either unknown, or not valid on the next day, in which case it starts from zero
    once it becomes valid.
    """
    next_day = date_literal(opening_day + ONE_DAY)
    account_validity = summarise(
        accounts,
        ["account_rk"],
        f"bool_or({next_day} BETWEEN {START} AND {END}) AS carries_on",
    )
    return (
        snapshots.filter(f"on_date = {date_literal(opening_day)}")
        .join(account_validity, "account_rk", "left")
        .filter("carries_on IS NOT TRUE")
        .selectExpr(
            *snapshots.columns,
            "IF(carries_on IS NULL, 'unknown_account', 'not_valid') AS reason",
        )
    )


def check_report(report: DataFrame) -> DataFrame:
    """Validate the balance roll-forward of each report row.

    The closing balance must equal the opening balance plus net turnover, and the opening balance
    must equal the closing balance of the immediately preceding period, if present.
    """
    window = "PARTITION BY ledger_account ORDER BY from_date"
    is_contiguous = f"lag(to_date) OVER ({window}) = date_sub(from_date, 1)"
    carry_diff = f"IF({is_contiguous}, balance_in_total - lag(balance_out_total) OVER ({window}), NULL)"
    expected_closing = f"balance_in_total + {_NET_TURNOVER_EXPR}"
    return report.selectExpr(
        "from_date",
        "ledger_account",
        "characteristic",
        f"{to_money(expected_closing)} AS expected_closing",
        f"{to_money(f'balance_out_total - ({expected_closing})')} AS movement_difference",
        f"{to_money(carry_diff)} AS carry_difference",
    ).selectExpr(
        "*",
        "CASE WHEN movement_difference != 0 OR carry_difference != 0 THEN 'failed'"
        " WHEN expected_closing IS NULL THEN 'unchecked' ELSE 'ok' END AS status",
    )


def build_movement_bridge(
    report: DataFrame,
    turnover: DataFrame,
    balance_spans: DataFrame,
    accounts: DataFrame,
    months: Sequence[Period],
) -> DataFrame:
    """Break down the `movement_difference` of calendar-month trial balances by cause.

    Three causes are computed independently: balances dropped when an account's validity ended,
    turnover on accounts with an unknown side, and turnover on accounts whose side is the opposite
    of that in the chart of accounts. The residual is `unexplained` and should be 0.
    `balance_spans` must include the opening day. Report rows with an unknown side are excluded.
    """
    next_start = "lead(valid_from) OVER (PARTITION BY account_rk ORDER BY valid_from)"
    lapsed_balances = balance_spans.selectExpr(
        "account_rk",
        "date_add(valid_to, 1) AS on_date",
        "balance_out_rub AS vanished",
        f"{next_start} AS next_start",
    ).filter("on_date IS DISTINCT FROM next_start")
    movements = turnover.selectExpr(
        "account_rk",
        "on_date",
        "debit_sign",
        "debet_amount_rub - credit_amount_rub AS net_debit",
    )
    ledger_movements = (
        union_all([movements, lapsed_balances])
        .join(get_reporting_versions(accounts, months), "account_rk")
        .filter("last_day(on_date) BETWEEN ends_from AND ends_to")
    )
    cause_totals = summarise(
        ledger_movements,
        ["last_day(on_date) AS to_date", "ledger_account"],
        f"{money_sum('vanished')} AS vanished",
        f"{money_sum('net_debit', 'debit_sign = 1')} AS on_assets",
        f"{money_sum('net_debit', 'debit_sign = -1')} AS on_liabilities",
        f"{money_sum('net_debit', 'debit_sign = 0')} AS on_others",
    )
    is_asset = f"characteristic = '{ASSET}'"
    movement_diff = f"balance_out_total - balance_in_total - {_NET_TURNOVER_EXPR}"
    unknown_side_diff = f"coalesce(IF({is_asset}, -on_others, on_others), 0)"
    opposite_side_diff = f"coalesce(IF({is_asset}, -on_liabilities, on_assets), 0) * 2"
    explained_diff = "from_lapsed_accounts + from_unknown_sides + from_opposite_sides"
    return (
        report.filter(f"characteristic IN ('{ASSET}', '{LIABILITY}')")
        .join(cause_totals, ["to_date", "ledger_account"], "left")
        .selectExpr(
            "from_date",
            "ledger_account",
            f"{to_money(movement_diff)} AS movement_difference",
            f"{to_money('coalesce(-vanished, 0)')} AS from_lapsed_accounts",
            f"{to_money(unknown_side_diff)} AS from_unknown_sides",
            f"{to_money(opposite_side_diff)} AS from_opposite_sides",
        )
        .selectExpr(
            "*",
            f"{to_money(f'movement_difference - ({explained_diff})')} AS unexplained",
        )
    )


def find_manual_edits(report_lines: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Return report lines whose totals or movement are off by at least `tolerance`.

    The tolerance allows for floating-point error.
    """
    differences = {
        name: f"{name}_total - {name}_rub - {name}_val" for name in REPORT_MEASURES
    }
    differences["movement"] = (
        f"balance_out_total - balance_in_total - {_NET_TURNOVER_EXPR}"
    )
    rules = ", ".join(
        f"'{rule}', {to_money(expr)}" for rule, expr in differences.items()
    )
    return (
        report_lines.selectExpr(
            "*", f"stack({len(differences)}, {rules}) AS (rule, difference)"
        )
        .filter(f"abs(difference) >= {tolerance}")
        .select("file_path", "line_no", "rule", "ledger_account", "difference")
    )


def find_changed_turnover_accounts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one `account_rk` per account-day whose net turnover differs between mart versions."""

    def select_net(turnover: DataFrame, plus: str, minus: str) -> DataFrame:
        amounts = (
            f"{plus}_{name} - {minus}_{name} AS {name}"
            for name in ("amount", "amount_rub")
        )
        return turnover.selectExpr(*BALANCES.key, *amounts)

    combined = select_net(new, "debet", "credit").unionByName(
        select_net(old, "credit", "debet")
    )
    num_partitions = tasks_for(new.sparkSession, combined.count())
    combined = unpacked(
        pack_decimals(combined).repartition(num_partitions, *BALANCES.key)
    )
    account_days = summarise(
        combined, BALANCES.key, "sum(amount) != 0 OR sum(amount_rub) != 0 AS moved"
    )
    return account_days.filter("moved").select("account_rk")


def diff_balances(
    old: DataFrame, new: DataFrame, accounts: DataFrame | None = None
) -> DataFrame:
    """Return the account-days that differ between two balance mart versions, with both values.

    `accounts`, if given, must contain every `account_rk` that can differ. Most rows for other
    accounts are then filtered out at scan time instead of being shuffled.
    """
    num_partitions = tasks_for(new.sparkSession, new.count())
    if accounts is not None:
        old, new = map(build_key_filter(accounts, "account_rk"), (old, new))

    def prepare_side(df: DataFrame, prefix: str) -> DataFrame:
        packed = pack_decimals(
            df.selectExpr(*(f"{c} AS {prefix}_{c}" for c in BALANCES.columns))
        )
        month = F.trunc(f"{prefix}_on_date", "month")
        return packed.repartition(num_partitions, f"{prefix}_account_rk", month)

    # Joining within a month co-locates an account's rows, so days without activity compress well.
    join_condition = F.expr(
        "old_account_rk = new_account_rk AND datediff(old_on_date, new_on_date) = 0"
        " AND trunc(old_on_date, 'month') = trunc(new_on_date, 'month')"
    )
    return (
        unpacked(
            prepare_side(old, "old").join(
                prepare_side(new, "new"), join_condition, "full"
            )
        )
        .filter(
            " OR ".join(
                f"old_{name} IS DISTINCT FROM new_{name}" for name in BALANCE_AMOUNTS
            )
        )
        .selectExpr(
            *(f"coalesce(old_{name}, new_{name}) AS {name}" for name in BALANCES.key),
            *(
                f"{prefix}_{name}"
                for name in BALANCE_AMOUNTS
                for prefix in ("old", "new")
            ),
        )
    )


def compute_rate_change_impact(
    old: Books, new_rates: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Return the trial-balance rows whose totals `new_rates` would change, as new minus old.

    The report is linear in the rouble amounts, so it is built only once, from their deltas.
    """
    new = Books(old.source, old.period, old.conventions, new_rates)
    delta_columns = {
        f"{amount}_rub": F.expr(to_money(f"{to_roubles(amount)} - {amount}_rub"))
        for amount in ("debet_amount", "credit_amount")
    }
    turnover_delta = (
        with_rate(old.turnover.drop("rate", "rate_gap"), new.daily_rates)
        .withColumns(delta_columns)
        .filter("debet_amount_rub != 0 OR credit_amount_rub != 0")
    )
    negated_opening = old.opening_balances.selectExpr(
        *BALANCES.key, *(f"-{name} AS {name}" for name in BALANCE_AMOUNTS)
    )
    opening_delta = new.opening_balances.unionByName(negated_opening)
    carried_forward = balances.balance_spans(
        opening_delta, turnover_delta, old.account_spans, old.period
    )
    spans = union_all([carried_forward, balances.as_spans(opening_delta)])
    return (
        form_101(turnover_delta, spans, old.accounts, old.chart, periods)
        .selectExpr(
            *REPORT_KEY, *(f"{name}_total AS {name}_change" for name in REPORT_MEASURES)
        )
        .filter(" OR ".join(f"{name}_change != 0" for name in REPORT_MEASURES))
    )
