"""Test the month-end close on the small bank dataset."""

from datetime import date

import pytest

from ledgerloom.plans.month_end import close_month
from ledgerloom.queries.drills import InjectedFailure, FaultInjectingWarehouse
from ledgerloom.tables import AUDIT_LOG, DETAIL_TABLES, FORM_101, FORM_101_COPY
from tests import small_bank
from tests.small_bank import JANUARY_REPORT
from tests.support import to_multiset


def test_interrupted_close_resumes_and_balances_carry_forward_to_next_month(
    warehouse, tmp_path
):
    delivery = small_bank.write_delivery(tmp_path / "delivery")
    with pytest.raises(InjectedFailure):
        close_month(
            FaultInjectingWarehouse(warehouse, FORM_101), delivery, date(2018, 2, 1)
        )
    warehouse = warehouse.reopened()
    close_month(warehouse, delivery, date(2018, 2, 1))

    assert to_multiset(warehouse.read(FORM_101_COPY)) == to_multiset(JANUARY_REPORT)
    audit_rows = warehouse.read(AUDIT_LOG).orderBy("log_id").collect()
    load_steps = [f"load {table.name}" for table in DETAIL_TABLES]
    expected_steps = [
        *load_steps,
        "seed",
        "turnover",
        "balance",
        "report",
        "report",
        "export",
        "import",
    ]
    assert [row.log_message for row in audit_rows] == expected_steps
    assert [row.log_message for row in audit_rows if row.log_err_code] == ["report"]

    close_month(warehouse, delivery, date(2018, 3, 1))
    report_copy_df = warehouse.read(FORM_101_COPY)
    assert to_multiset(report_copy_df.filter("month(to_date) = 1")) == to_multiset(
        JANUARY_REPORT
    )
    february_df = report_copy_df.filter("month(to_date) = 2").select(
        "ledger_account", "balance_in_total"
    )
    assert to_multiset(february_df) == to_multiset(
        [("11111", 1950), ("22222", 950), ("33333", 0)]
    )
