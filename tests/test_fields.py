"""Test parsing of extract fields. The malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from ledgerloom.functions.fields import (
    first_violated_rule,
    format_double,
    format_decimal,
    parse_field,
)
from ledgerloom.functions.money import MONEY_TYPE, RATE_TYPE, to_roubles
from ledgerloom.periods import Period
from ledgerloom.tables import Field
from tests.support import make_df, jan, override_spark_conf

NULL_CASES = dict.fromkeys([None, "", "  ", "NaN", " NULL ", "N/A"])
PARSING_CASES = {
    Field("day", "date"): {
        **NULL_CASES,
        **dict.fromkeys(
            ["2018-01-09", "09.01.2018", " 09-01-2018 ", "09/01/2018"], jan(9)
        ),
        "01/13/2018": jan(13),
        "29.02.2016": date(2016, 2, 29),
        **dict.fromkeys(
            ["31.02.2018", "2018-13-01", "9.1.2018", "09.01-2018", "2018-01-09T00"]
        ),
        **dict.fromkeys(
            ["2018", "2018-01-09\n", "\t2018-01-09", "00.00.0000", "0000-01-01"]
        ),
    },
    Field("key", "bigint"): {
        **NULL_CASES,
        **dict.fromkeys(["8", "+8", " 8.0 ", "0" * 30 + "8"], 8),
        str(-(2**63)): -(2**63),
        "9007199254740993.0": 2**53 + 1,
        **dict.fromkeys([str(2**63), "8.", "8.00", "8.5", "8e0", "８", "8L", "null"]),
    },
    Field("flag", "int"): {"2147483647": 2**31 - 1, "2147483648": None},
    Field("amount", MONEY_TYPE): {
        **NULL_CASES,
        "3.000000000000E+04": Decimal(30000),
        "0.000000005": Decimal("0.00000001"),
        "-0.000000005": Decimal("-0.00000001"),
        "999999999999999.99999999": Decimal("999999999999999.99999999"),
        **dict.fromkeys(
            ["0.0000000049999999999999999999999999999999999999999", "0e99"], 0
        ),
        "1e-99999999": 0,
        **dict.fromkeys(
            ["1e15", "999999999999999.999999995", "1e99999999999", ".5", "5.", "1,5"]
        ),
        **dict.fromkeys(["inf", "--1", "1 000", "1d"]),
    },
    Field("rate", RATE_TYPE): {"57.6002": Decimal("57.6002"), "1000000": None},
    Field("text", "string"): {**NULL_CASES, " 036 ": " 036 ", "null": "null"},
    Field("code", "string", zero_padded=True): {
        **dict.fromkeys(NULL_CASES, "000"),
        **dict.fromkeys(["8", "8.0", "8.9", " 0008 ", "0.8e1"], "008"),
        "1234": "1234",
        "USD": None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("field", PARSING_CASES, ids=lambda field: field.name)
def test_parse_field_accepts_only_supported_formats(spark, field, ansi):
    raw_df = make_df(spark, "text string", [(text,) for text in PARSING_CASES[field]])
    with override_spark_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_values = dict(
            raw_df.selectExpr("text", parse_field("text", field)).collect()
        )
    assert parsed_values == PARSING_CASES[field]


@pytest.mark.parametrize(
    ("field", "rules"),
    [
        (Field("a", "date", required=True), {"N/A": "missing", "soon": "unreadable"}),
        (Field("a", "date"), {"N/A": None, "2018-01-01": None}),
        (
            Field("a", "string", max_length=2),
            {"Ж𝔸": None, "ЖЖ ": "too_long", " NULL": None},
        ),
        (
            Field("a", "string", max_length=3, zero_padded=True),
            {"008.0": None, "1e3": "too_long"},
        ),
    ],
)
def test_reports_first_violated_rule(spark, field, rules):
    raw_df = make_df(spark, "text string", [(text,) for text in rules])
    rule_expr = first_violated_rule("text", parse_field("text", field), field)
    assert dict(raw_df.selectExpr("text", rule_expr).collect()) == rules


def test_conversion_rounds_once_and_away_from_zero(spark):
    cases = [
        ("0.00000001", "0.5"),
        ("-0.00000001", "0.5"),
        ("12345678901.23456789", "57.60020001"),
    ]
    converted_df = make_df(
        spark, f"amount {MONEY_TYPE}, rate {RATE_TYPE}", cases
    ).selectExpr(to_roubles("amount"))
    expected = ["0.00000001", "-0.00000001", "711113573970.34814639"]
    assert [value for (value,) in converted_df.collect()] == list(
        map(Decimal, expected)
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_formats_amounts_without_scientific_notation(spark, ansi):
    amounts_df = make_df(
        spark, f"a {MONEY_TYPE}", [(0,), ("0.00000001",), (-(10**14),), ("0.1",)]
    )
    with override_spark_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(
            amounts_df.selectExpr(format_decimal("a"), format_double("a")).collect()
        ) == {
            "0.00000000": "0.0",
            "0.00000001": "0.00000001",
            "-100000000000000.00000000": "-100000000000000.0",
            "0.10000000": "0.1",
        }


def test_report_period_is_the_month_before_the_run_date():
    assert Period.month_before(date(2018, 2, 1)) == Period(jan(1), jan(31))
    assert Period.month_before(date(2018, 3, 31)) == Period(
        date(2018, 2, 28), date(2018, 3, 30)
    )
    assert Period.month_before(jan(15)).eve == date(2017, 12, 14)


def test_period_splits_into_batches_and_whole_months():
    assert Period(jan(1), jan(5)).split(3) == [
        Period(jan(1), jan(3)),
        Period(jan(4), jan(5)),
    ]
    february = Period(date(2018, 2, 1), date(2018, 2, 28))
    assert Period(jan(2), date(2018, 3, 30)).whole_months() == [february]
    with pytest.raises(ValueError):
        Period(jan(2), jan(1))
