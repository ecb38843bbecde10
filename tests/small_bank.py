"""Synthetic data for a bank with four accounts, small enough to verify by hand."""

from datetime import date
from pathlib import Path

from ledgerloom.functions.accounts import ASSET, LIABILITY
from ledgerloom.tables import ACCOUNTS, CHART, CURRENCIES, POSTINGS, RATES, SNAPSHOTS
from tests.support import jan, write_parquet

OPENING_DATE = date(2017, 12, 31)
FAR_FUTURE = date(2050, 12, 31)
ROUBLE, DOLLAR = 1, 2


def account(
    account_rk, ledger_account, side, currency="643", first=jan(1), last=FAR_FUTURE
):
    account_number = f"{ledger_account}{account_rk:015d}"
    return (
        first,
        last,
        account_rk,
        account_number,
        side,
        DOLLAR if currency == "840" else ROUBLE,
        currency,
    )


def chart_row(ledger_account, side, **overrides):
    values = {
        "chapter": ASSET,
        "ledger_account": ledger_account,
        "characteristic": side,
    }
    values |= {"start_date": date(2008, 1, 1), "end_date": FAR_FUTURE} | overrides
    return tuple(values.get(column) for column in CHART.columns)


def report_row(dimensions, *measures):
    """Build a January row from (rouble, foreign) pairs for opening, debit, credit and closing."""
    amounts = [
        amount
        for rouble, foreign in measures
        for amount in (rouble, foreign, rouble + foreign)
    ]
    return jan(1), jan(31), *dimensions, *amounts


TABLES = {
    ACCOUNTS: [
        account(1, 11111, ASSET),
        account(2, 11111, ASSET, "840"),
        account(3, 22222, LIABILITY, "810"),
        account(4, 33333, LIABILITY),
    ],
    SNAPSHOTS: [
        (OPENING_DATE, 1, ROUBLE, 1000),
        (OPENING_DATE, 2, DOLLAR, 10),
        (OPENING_DATE, 3, ROUBLE, 500),
    ],
    POSTINGS: [
        (jan(9), 3, 1, 200, 200),
        (jan(10), 3, 2, 300, 5),
        (jan(15), 1, 3, 50, 50),
    ],
    RATES: [
        (date(2017, 12, 30), jan(9), DOLLAR, 50, "840"),
        (jan(10), jan(31), DOLLAR, 60, "840"),
    ],
    CURRENCIES: [
        (ROUBLE, OPENING_DATE, FAR_FUTURE, "643", "RUB"),
        (DOLLAR, OPENING_DATE, FAR_FUTURE, "840", "USD"),
    ],
    CHART: [chart_row(11111, ASSET), chart_row(22222, LIABILITY)],
}

JANUARY_REPORT = [
    report_row((ASSET, "11111", ASSET), (1000, 500), (200, 300), (50, 0), (1150, 800)),
    report_row((ASSET, "22222", LIABILITY), (500, 0), (50, 0), (500, 0), (950, 0)),
    report_row((None, "33333", None), (0, 0), (0, 0), (0, 0), (0, 0)),
]


def store_tables(warehouse, folder: Path, tables: dict) -> None:
    """Overwrite each warehouse table with the given rows."""
    with warehouse.change() as transaction:
        for table, rows in tables.items():
            transaction.attach(table, write_parquet(folder, table, rows))


def write_delivery(folder: Path, tables: dict = TABLES) -> Path:
    """Write the given rows as well-formed CSV extracts, one file per table."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        column_indices = [
            table.columns.index(column) for column in table.delivered_columns
        ]
        lines = [";".join(table.delivered_columns).upper()]
        lines += [
            ";".join("" if row[n] is None else str(row[n]) for n in column_indices)
            for row in rows
        ]
        (folder / f"{table.name}.csv").write_text("\r\n".join(lines), encoding="utf-8")
    return folder
