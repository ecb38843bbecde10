"""Synthetic bank data in which nearly every row is an edge case. Files are malformed on purpose."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from ledgerloom.functions.accounts import ASSET, LIABILITY
from ledgerloom.sources.packed_files import (
    EXTRACT_FILES,
    FEBRUARY_DELIVERY,
    RAW_TABLES,
    REPORT_FILES,
)
from ledgerloom.tables import (
    ACCOUNTS,
    AUDIT_LOG,
    CHART,
    CURRENCIES,
    FORM_101,
    POSTINGS,
    RATES,
    SNAPSHOTS,
)
from tests.small_bank import OPENING_DATE, chart_row
from tests.support import jan, write_parquet

KNOWN_ACCOUNTS = [-(2**63), -7, 0, *range(1, 25), 2**63 - 1]
UNKNOWN_ACCOUNTS = [100, 101]
LEDGER_CODES = ["11111", "22222", "33333", "01234", " 4444", "55", "NULL ", '6;"6']
SIDES = [ASSET, ASSET, LIABILITY, LIABILITY, "A", "п"]
AMOUNTS = [
    None,
    0,
    10,
    10,
    -10,
    "0.00000001",
    "-0.00000005",
    "1234.56789012",
    7_000_000,
]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "NaN",
        " NULL ",
        "N/A",
        "null",
        "1e19",
        "1,5",
        "+7",
        "7.0",
        "7.00",
        "2.5E+1",
    ),
    *(
        "31.02.2018",
        "01/13/2018",
        "1.1.2018",
        "01.02-2018",
        "9" * 20,
        'a;"b"',
        "ЖЖЖЖ",
        "\t1",
    ),
]


def write(output_dir: Path, seed: int, empty: bool = False) -> Path:
    """Write all input tables as Parquet, with no rows if `empty` is set."""
    for table, rows in _DataGenerator(seed).tables().items():
        write_parquet(output_dir, table, [] if empty else rows, table.name)
    return output_dir


class _DataGenerator(random.Random):
    def tables(self) -> dict:
        row_factories = {
            POSTINGS: (self.posting, 700),
            SNAPSHOTS: (self.snapshot, 90),
            ACCOUNTS: (self.account, 90),
            CURRENCIES: (self.currency, 12),
            RATES: (self.rate, 40),
            CHART: (self.chart, 16),
        }

        def generate_rows(table) -> list[tuple]:
            make_row, count = row_factories[table]
            return [make_row() for _ in range(count)]

        tables = {
            table: _deduplicate_by_key(table, generate_rows(table))
            for table in row_factories
        }
        tables[POSTINGS] += self.deals() + self.ring()

        def generate_raw_rows(target) -> list[tuple]:
            rows = generate_rows(target) + tables[target][:20] * 2
            line_numbers = self.sample(range(-5, 10 * len(rows)), len(rows))
            return [
                (*map(self.spell, row), n)
                for row, n in zip(rows, line_numbers, strict=True)
            ]

        def generate_csv_extracts() -> dict:
            return {
                f"{t.name}.csv": self.file(t, generate_rows(t))
                for t in (CURRENCIES, RATES, CHART)
            }

        tables |= {raw: generate_raw_rows(target) for target, raw in RAW_TABLES.items()}
        files = generate_csv_extracts()
        for batch in ("b1", "_b 2+%41", ".b3", "пакет:4", "a=b/c"):
            files[f"archive/{batch}/ft_posting_f.csv"] = self.file(
                POSTINGS, generate_rows(POSTINGS)[:30]
            )
        tables[EXTRACT_FILES] = [
            *files.items(),
            ("empty.csv", b""),
            ("mark only.csv", b"\xef\xbb\xbf"),
            ("_blank.csv", b"\r\n\n"),
            ("old/cut short.csv", b"\xef\xbb\xbfa;b\n\xd0\x96\xd0"),
            ("archive/b1/FT_POSTING_F.CSV", b"ignored"),
            ("archive/.csv", b"chapter;CHAPTER\n1;2"),
            ("ж" * 100 + ".csv", b"\r"),
        ]
        tables[REPORT_FILES] = [
            (
                f"branch {n}/2017-12.csv",
                self.file(FORM_101, [self.report() for _ in range(15)]),
            )
            for n in range(4)
        ]
        tables[AUDIT_LOG] = [
            self.step(log_id) for log_id in self.sample(range(-9, 900), 150)
        ]
        tables |= {
            raw: generate_raw_rows(t) for t, raw in FEBRUARY_DELIVERY.raw_tables.items()
        }
        tables[FEBRUARY_DELIVERY.files] = list(generate_csv_extracts().items())
        for path in (
            "branch 1/_late.csv",
            "branch 1/Z:.csv",
            "Branch 1/a.csv",
            "loose",
        ):
            january_rows = [(jan(1), jan(31), *self.report()[2:]) for _ in range(15)]
            tables[REPORT_FILES].append(
                (path, self.file(FORM_101, january_rows, surplus_columns=False))
            )
        return tables

    def day(self) -> date:
        boundary_dates = [OPENING_DATE, jan(1), jan(9), jan(31), date(2018, 3, 31)]
        edge_case_dates = [date(1999, 12, 31), *boundary_dates, date(2040, 2, 29)]
        typical_date = jan(1) + timedelta(self.randrange(-10, 100))
        return self.choice(edge_case_dates) if self.random() < 0.3 else typical_date

    def validity(self, allow_open_ended: bool = True) -> tuple:
        start = self.day()
        end_dates = [start + timedelta(days) for days in (-3, 0, 5, 20, 45, 200)] + [
            date.max
        ] * 2
        return start, self.choice(end_dates + [None] * allow_open_ended)

    def posting(self) -> tuple:
        accounts = [
            self.choice([1, self.choice(KNOWN_ACCOUNTS + UNKNOWN_ACCOUNTS)])
            for _ in range(2)
        ]
        return self.day(), *accounts, *self.choices(AMOUNTS, k=2)

    def deals(self) -> list[tuple]:
        signs = self.choices([1, -1], k=120)
        return [
            (jan(self.randint(1, 9)), 2, self.randint(3, 5), 3 * s, 4 * s)
            for s in signs
        ]

    def ring(self) -> list[tuple]:
        return [(jan(20), 200 + n, 200 + (n + 1) % 6, 9, 9) for n in range(6)] + [
            (OPENING_DATE, 300, 300)
        ]

    def snapshot(self) -> tuple:
        day = self.choice([OPENING_DATE, self.day()])
        currency = self.choice([None, 1, 2, 3])
        return (
            day,
            self.choice(KNOWN_ACCOUNTS + UNKNOWN_ACCOUNTS),
            currency,
            self.choice(AMOUNTS),
        )

    def account(self) -> tuple:
        account_number = self.choice(LEDGER_CODES) + self.choice(
            ["", "0" * 15, "0" * 15]
        )
        currency = self.randint(1, 4), self.choice(["810", "643", "840", "36"])
        return (
            *self.validity(False),
            self.choice(KNOWN_ACCOUNTS),
            account_number,
            self.choice(SIDES),
            *currency,
        )

    def currency(self) -> tuple:
        codes = self.choice([None, "810", "36", "8.9"]), self.choice(
            [None, "USD", "РУБ"]
        )
        return self.randint(1, 3), *self.validity(), *codes

    def rate(self) -> tuple:
        rate = self.choice([None, 1, "0.5", "57.6002", "0.00000001", "3.33333333"])
        return *self.validity(), self.randint(2, 3), rate, self.choice([None, "36"])

    def chart(self) -> tuple:
        start, end = self.validity()
        return chart_row(
            self.choice([11111, 22222, 1234, 55]),
            self.choice([*SIDES, None]),
            start_date=start - timedelta(40),
            end_date=end,
            section_number=self.choice([None, 1, 2]),
            ledger1_account=self.choice([None, 111]),
            ledger_account_name=self.choice(['Счёт "А"; прочее ', "Я" * 153]),
            is_resident=1,
        )

    def report(self) -> tuple:
        dimensions = ASSET, self.choice(LEDGER_CODES), self.choice(SIDES)
        return (
            self.day(),
            self.choice([None, OPENING_DATE]),
            *dimensions,
            *self.choices(AMOUNTS, k=12),
        )

    def step(self, log_id: int) -> tuple:
        start = datetime(2018, 1, 1, 22, tzinfo=UTC) + timedelta(
            minutes=5 * self.randrange(60)
        )
        end = start + timedelta(
            microseconds=self.choice([-1, 0, 7, 7, self.randrange(10**9)])
        )
        error = self.choice(
            [(None, None)] * 3 + [("22001", "too long"), (None, ""), ("", None)]
        )
        return (
            log_id,
            start,
            end,
            self.choice(["load", "load", "Load", "load "]),
            *error,
        )

    def spell(self, value) -> str | None:
        if self.random() < 0.05:
            return self.choice(EDGE_CASE_TEXTS)
        if isinstance(value, date):
            return value.strftime(
                self.choice(["%Y-%m-%d", " %d.%m.%Y ", "%d/%m/%Y", "%m-%d-%Y"])
            )
        return None if value is None else str(value)

    def file(self, table, rows, surplus_columns: bool = True) -> bytes:
        header = self.sample(table.delivered_columns, len(table.delivered_columns))
        header += ["remark", header[0]] * surplus_columns
        lines = [
            "",
            ";".join(self.choice([name, name.upper(), f'"{name}"']) for name in header),
        ]
        for row in rows:
            values = dict(zip(table.columns, row, strict=True)) | {"remark": "Да; нет"}
            fields = [
                _quote_csv_field(self.spell(values[name]) or "") for name in header
            ]
            lines.append(
                ";".join(self.choice([fields] * 12 + [fields[1:], [*fields, ""], []]))
            )
        line_ending = self.choice(["\n", "\r\n"])
        text = line_ending.join(lines) + self.choice(["", line_ending, "\r"])
        return text.encode(self.choice(["utf-8", "utf-8-sig", "windows-1251"]))


def _quote_csv_field(text: str) -> str:
    return '"' + text.replace('"', '""') + '"' if set(text) & set(';"') else text


def _deduplicate_by_key(table, rows: list[tuple]) -> list[tuple]:
    key_indices = [table.columns.index(column) for column in table.key]
    return (
        list({tuple(row[i] for i in key_indices): row for row in rows}.values())
        if key_indices
        else rows
    )
