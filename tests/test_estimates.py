"""Test that approximate aggregates stay within their error bounds of the exact results."""

import math

from ledgerloom.queries import analytics
from ledgerloom.queries.sql import get_reference_sql
from tests.support import to_multiset, run_sql

VALID_LEGS_SQL = (
    f"({get_reference_sql('posting_legs')}) JOIN ({get_reference_sql('account_days')})"
    " USING (on_date, account_rk)"
)


def index_by_first_two_columns(rows) -> dict:
    return {row[:2]: row[2:] for row in to_multiset(rows)}


def test_approx_active_accounts_within_relative_error(spark, ledger_folder):
    exact = run_sql(
        ledger_folder,
        "SELECT date_trunc('month', on_date)::DATE AS month, ledger_account, count(*),"
        f" count(DISTINCT account_rk) FROM {VALID_LEGS_SQL} GROUP BY CUBE (month, ledger_account)",
    )
    estimated = index_by_first_two_columns(
        analytics.approx_active_accounts(spark, str(ledger_folder))
    )
    assert estimated.keys() == index_by_first_two_columns(exact).keys()
    for group_key, (leg_count, account_count) in index_by_first_two_columns(
        exact
    ).items():
        assert estimated[group_key][0] == leg_count
        assert abs(estimated[group_key][1] - account_count) <= 0.03 * account_count


def test_approx_amount_quantiles_within_rank_error(spark, ledger_folder):
    exact = run_sql(
        ledger_folder,
        "SELECT ledger_account, side, list_sort(list((abs(amount) * rate)::DOUBLE)) AS sizes"
        f" FROM {VALID_LEGS_SQL} WHERE amount IS NOT NULL GROUP BY ALL",
    )
    estimated = index_by_first_two_columns(
        analytics.approx_amount_quantiles(spark, str(ledger_folder))
    )
    assert len(estimated) == exact.num_rows
    for ledger_account, side, amounts in (row.values() for row in exact.to_pylist()):
        leg_count, *quantiles = estimated[ledger_account, side]
        assert leg_count == len(amounts)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.002) * leg_count), 1)
            max_rank = min(math.ceil((probability + 0.002) * leg_count), leg_count)
            assert (
                amounts[min_rank - 1] - 0.01 <= estimate <= amounts[max_rank - 1] + 0.01
            )
