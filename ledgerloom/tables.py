"""Warehouse table definitions: columns, types, constraints, keys and partitioning.

`debet` and `cource` are the source system's spellings, and part of the data interface.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from ledgerloom.functions.money import MONEY_TYPE, RATE_TYPE, TOTAL_TYPE


@dataclass(frozen=True)
class Field:
    """A column definition. Unless `delivered`, it is maintained manually and loads skip it."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    delivered: bool = True
    zero_padded: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. Loads upsert on `key`, or overwrite the table if it has no key.

    `day_column`, if set, is the partition column, so each day can be read or overwritten separately.
    """

    namespace: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    day_column: str | None = None

    @property
    def full_name(self) -> str:
        return f"{self.namespace}.{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def delivered_fields(self) -> list[Field]:
        return [field for field in self.fields if field.delivered]

    @property
    def delivered_columns(self) -> list[str]:
        return [field.name for field in self.delivered_fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def clone(self, name: str) -> Table:
        """Return a renamed copy of this definition, in the same namespace unless `name` has one."""
        namespace, _, table_name = name.rpartition(".")
        return replace(self, namespace=namespace or self.namespace, name=table_name)


def _text(name: str, max_length: int, **options) -> Field:
    return Field(name, "string", max_length=max_length, **options)


def _manual_int_fields(*names: str) -> list[Field]:
    return [Field(name, "int", delivered=False) for name in names]


def _manual_char_fields(*names: str) -> list[Field]:
    return [_text(name, 1, delivered=False) for name in names]


SNAPSHOTS = Table(
    "ds",
    "ft_balance_f",
    (
        Field("on_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("currency_rk", "bigint"),
        Field("balance_out", MONEY_TYPE),
    ),
    key=("on_date", "account_rk"),
    day_column="on_date",
)

POSTINGS = Table(
    "ds",
    "ft_posting_f",
    (
        Field("oper_date", "date", required=True),
        Field("credit_account_rk", "bigint", required=True),
        Field("debet_account_rk", "bigint", required=True),
        Field("credit_amount", MONEY_TYPE),
        Field("debet_amount", MONEY_TYPE),
    ),
    day_column="oper_date",
)

ACCOUNTS = Table(
    "ds",
    "md_account_d",
    (
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        _text("account_number", 20, required=True),
        _text("char_type", 1, required=True),
        Field("currency_rk", "bigint", required=True),
        _text("currency_code", 3, required=True),
    ),
    key=("data_actual_date", "account_rk"),
)

CURRENCIES = Table(
    "ds",
    "md_currency_d",
    (
        Field("currency_rk", "bigint", required=True),
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date"),
        _text("currency_code", 3, zero_padded=True),
        _text("code_iso_char", 3),
    ),
    key=("currency_rk", "data_actual_date"),
)

RATES = Table(
    "ds",
    "md_exchange_rate_d",
    (
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date"),
        Field("currency_rk", "bigint", required=True),
        Field("reduced_cource", RATE_TYPE),
        _text("code_iso_num", 3),
    ),
    key=("data_actual_date", "currency_rk"),
)

CHART = Table(
    "ds",
    "md_ledger_account_s",
    (
        _text("chapter", 1),
        _text("chapter_name", 16),
        Field("section_number", "int"),
        _text("section_name", 22),
        _text("subsection_name", 21),
        Field("ledger1_account", "int"),
        _text("ledger1_account_name", 47),
        Field("ledger_account", "bigint", required=True),
        _text("ledger_account_name", 153),
        _text("characteristic", 1),
        *_manual_int_fields("is_resident", "is_reserve", "is_reserved", "is_loan"),
        *_manual_int_fields("is_reserved_assets", "is_overdue", "is_interest"),
        _text("pair_account", 5, delivered=False),
        Field("start_date", "date", required=True),
        Field("end_date", "date"),
        *_manual_int_fields("is_rub_only"),
        *_manual_char_fields(
            "min_term", "min_term_measure", "max_term", "max_term_measure"
        ),
        *_manual_char_fields(
            "ledger_acc_full_name_translit", "is_revaluation", "is_correct"
        ),
    ),
    key=("ledger_account", "start_date"),
)

TURNOVER_AMOUNTS = (
    "credit_amount",
    "credit_amount_rub",
    "debet_amount",
    "debet_amount_rub",
)

TURNOVER = Table(
    "dm",
    "dm_account_turnover_f",
    (
        Field("on_date", "date"),
        Field("account_rk", "bigint"),
        *(Field(name, MONEY_TYPE) for name in TURNOVER_AMOUNTS),
    ),
    key=("on_date", "account_rk"),
    day_column="on_date",
)

BALANCE_AMOUNTS = ("balance_out", "balance_out_rub")

BALANCES = Table(
    "dm",
    "dm_account_balance_f",
    (
        Field("on_date", "date"),
        Field("account_rk", "bigint"),
        *(Field(name, MONEY_TYPE) for name in BALANCE_AMOUNTS),
    ),
    key=("on_date", "account_rk"),
    day_column="on_date",
)

# Each measure has three columns: rouble accounts, foreign-currency accounts, and the total.
REPORT_MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
REPORT_PARTS = ("rub", "val", "total")

FORM_101 = Table(
    "dm",
    "dm_f101_round_f",
    (
        Field("from_date", "date"),
        Field("to_date", "date"),
        _text("chapter", 1),
        _text("ledger_account", 5),
        _text("characteristic", 1),
        *(
            Field(f"{name}_{part}", MONEY_TYPE)
            for name in REPORT_MEASURES
            for part in REPORT_PARTS
        ),
    ),
    key=("from_date", "to_date", "ledger_account"),
    day_column="to_date",
)

FORM_101_COPY = FORM_101.clone("dm_f101_round_f_v2")

AUDIT_LOG = Table(
    "logs",
    "logs_table",
    (
        Field("log_id", "bigint", required=True),
        Field("log_start_time", "timestamp", required=True),
        Field("log_end_time", "timestamp", required=True),
        Field("log_message", "string", required=True),
        Field("log_err_code", "string"),
        Field("log_err_msg", "string"),
    ),
    key=("log_id",),
)

QUARANTINE = Table(
    "logs",
    "quarantine",
    (
        Field("source", "string"),
        Field("table_name", "string"),
        Field("file_path", "string"),
        Field("line_no", "bigint"),
        Field("column_name", "string"),
        Field("rule", "string"),
        Field("raw_value", "string"),
    ),
)

VIOLATIONS = Table("logs", "extract_violations", QUARANTINE.fields[1:])

IMPORTED_FILES = Table(
    "logs",
    "imported_files",
    (
        Field("source", "string"),
        Field("file_path", "string"),
        Field("status", "string"),
        Field("rows_imported", "bigint"),
        Field("rows_bad", "bigint"),
        Field("control_sum", TOTAL_TYPE),
    ),
)

CONSOLIDATED_FORM_101 = replace(
    FORM_101,
    name="dm_f101_consolidated_f",
    fields=(
        *FORM_101.fields[:5],
        Field("branches", "bigint"),
        *(Field(field.name, TOTAL_TYPE) for field in FORM_101.fields[5:]),
    ),
)

ARCHIVED_POSTINGS = Table(
    "ds",
    "ft_posting_archive",
    (Field("file_path", "string"), Field("line_no", "bigint"), *POSTINGS.fields),
    key=("file_path", "line_no"),
    day_column="oper_date",
)

# Streaming jobs maintain the next three. The first two have one table per period, named by end date.
CLOSING_BALANCES = Table(
    "dm", "dm_closing_balance", BALANCES.fields[1:], key=("account_rk",)
)

MONTHLY_TURNOVER = Table(
    "dm",
    "dm_f101_turnover",
    (
        Field("from_date", "date"),
        Field("ledger_account", "string"),
        *(field for field in FORM_101.fields if field.name.startswith("turn_")),
    ),
    key=("from_date", "ledger_account"),
)

# Periods with no failures are stored too, since a late-arriving failure needs their run count.
STEP_COUNTS = Table(
    "logs",
    "step_counts",
    (
        Field("period_start", "timestamp"),
        Field("log_message", "string"),
        Field("runs", "bigint"),
        Field("failures", "bigint"),
        Field("last_failure_time", "timestamp"),
        Field("month_start", "date"),
    ),
    key=("period_start", "log_message"),
    day_column="month_start",
)

DETAIL_TABLES = (SNAPSHOTS, POSTINGS, ACCOUNTS, CURRENCIES, RATES, CHART)
MARTS = (TURNOVER, BALANCES, FORM_101)
STANDARD_TABLES = (*DETAIL_TABLES, *MARTS, FORM_101_COPY, AUDIT_LOG, QUARANTINE)
# The column summed as a control total when comparing two versions of a table.
CONTROL_COLUMNS = {
    SNAPSHOTS: "balance_out",
    POSTINGS: "debet_amount",
    RATES: "reduced_cource",
    TURNOVER: "debet_amount_rub",
    BALANCES: "balance_out_rub",
    FORM_101: "balance_out_total",
    FORM_101_COPY: "balance_out_total",
}
DECLARED_TABLES = {
    table.full_name: table
    for table in (
        *STANDARD_TABLES,
        VIOLATIONS,
        IMPORTED_FILES,
        CONSOLIDATED_FORM_101,
        ARCHIVED_POSTINGS,
        CLOSING_BALANCES,
        MONTHLY_TURNOVER,
        STEP_COUNTS,
    )
}


def derive_table(table: Table, columns: list[tuple[str, str]]) -> Table:
    """Return `table` with the given schema, cloning a declared table if its schema matches."""
    for declared in DECLARED_TABLES.values():
        if {(field.name, field.type) for field in declared.fields} == set(columns):
            return declared.clone(table.full_name)
    return replace(table, fields=tuple(Field(*column) for column in columns))
