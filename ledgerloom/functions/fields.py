"""SQL expressions for parsing extract fields into typed values and formatting them as text.

Every parser validates the format before casting, since Spark's casts accept far more than the
extract format allows. Unparseable values become null; the expressions never raise an error.
"""

from ledgerloom.functions.literals import string_literal
from ledgerloom.functions.money import MONEY_TYPE
from ledgerloom.tables import Field

# Strings that represent a missing value in extracts.
NULL_MARKERS = ("", "NaN", "NULL", "N/A")

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
_YEAR_LAST_DATE_PATTERN = r"[0-9]{2}([./-])[0-9]{2}\1" + _YEAR_PATTERN
_INTEGER_PATTERN = r"[+-]?[0-9]+(?:\.0)?"
_DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"
_SCIENTIFIC_PATTERN = _DECIMAL_PATTERN + "[eE][+-]?[0-9]+"
# Matches zero with any exponent, and exponents so negative that rounding would take minutes.
_ZERO_OR_UNDERFLOW_PATTERN = r"[+-]?(?:[0.]+[eE].*|[0-9.]{1,900}[eE]-0*[1-9][0-9]{3,})"


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^{pattern}\z'"


def is_missing(text: str) -> str:
    """Check whether the field is null or, after trimming spaces, one of `NULL_MARKERS`."""
    return f"coalesce(trim({text}) IN ({', '.join(map(string_literal, NULL_MARKERS))}), true)"


def parse_date(text: str) -> str:
    """Parse an ISO or day-first date, falling back to month-first if day-first is invalid."""
    first = f"left({text}, 2)"
    second = f"substr({text}, 4, 2)"
    year = f"substr({text}, 7)"
    day_first = f"try_cast(concat_ws('-', {year}, {second}, {first}) AS date)"
    month_first = f"try_cast(concat_ws('-', {year}, {first}, {second}) AS date)"
    return (
        f"CASE WHEN {_matches_pattern(text, _YEAR_LAST_DATE_PATTERN)} THEN coalesce({day_first}, {month_first})"
        f" WHEN {_matches_pattern(text, _ISO_DATE_PATTERN)} THEN try_cast({text} AS date) END"
    )


def parse_integer(text: str, data_type: str = "bigint") -> str:
    """Parse an optionally signed integer, allowing the trailing `.0` that spreadsheets add."""
    digits = f"substring_index({text}, '.', 1)"
    return f"CASE WHEN {_matches_pattern(text, _INTEGER_PATTERN)} THEN try_cast({digits} AS {data_type}) END"


def parse_amount(text: str, data_type: str = MONEY_TYPE) -> str:
    """Parse a plain or scientific decimal, rounding half away from zero to the type's scale."""
    number = (
        f"CASE WHEN {_matches_pattern(text, _DECIMAL_PATTERN)} THEN {text}"
        f" WHEN {_matches_pattern(text, _SCIENTIFIC_PATTERN)}"
        f" THEN regexp_replace({text}, r'^{_ZERO_OR_UNDERFLOW_PATTERN}$', '0') END"
    )
    return f"try_cast({number} AS {data_type})"


def parse_padded_code(text: str) -> str:
    """Parse and zero-pad a numeric code: 8 and 8.0 become 008, and a missing value becomes 000."""
    number = f"CAST({parse_amount(text)} AS bigint)"
    return (
        f"CASE WHEN {is_missing(text)} THEN '000'"
        f" WHEN {number} IS NOT NULL THEN format_string('%03d', {number}) END"
    )


def parse_field(text: str, field: Field) -> str:
    """Parse a field as its declared type. Missing or unparseable values become null."""
    trimmed = f"trim({text})"
    if field.zero_padded:
        return parse_padded_code(trimmed)
    if field.type == "string":
        return f"IF({is_missing(text)}, NULL, {text})"
    if field.type == "date":
        return parse_date(trimmed)
    if field.type in ("int", "bigint"):
        return parse_integer(trimmed, field.type)
    if field.type.startswith("decimal"):
        return parse_amount(trimmed, field.type)
    raise ValueError(
        f"extracts can't carry {field.name}, which is of type {field.type}"
    )


def first_violated_rule(text: str, value: str, field: Field) -> str:
    """Return the first rule a field violates given its raw text and parsed value; null if valid."""
    missing_rule = "'missing'" if field.required else "NULL"
    is_too_long = (
        f"length({value}) > {field.max_length}" if field.max_length else "false"
    )
    return (
        f"CASE WHEN {value} IS NULL THEN IF({is_missing(text)}, {missing_rule}, 'unreadable')"
        f" WHEN {is_too_long} THEN 'too_long' END"
    )


def format_decimal(amount: str) -> str:
    """Format a decimal at its full scale. Unlike a plain cast, this never writes zero as 0E-8."""
    return f"try_cast({amount} AS string)"


def format_double(amount: str) -> str:
    """Format a decimal as the nearest double, with a decimal point and no exponent below 1e18."""
    as_double = f"CAST({amount} AS double)"
    padded = format_decimal(f"try_cast({as_double} AS decimal(38,20))")
    return rf"coalesce(regexp_replace({padded}, r'(?<=\d)0+$', ''), CAST({as_double} AS string))"
