"""SQL expressions for decoding `;`-delimited files and splitting lines into fields."""

from ledgerloom.functions.literals import string_literal

UTF_8 = "utf-8"
LEGACY_ENCODING = "windows-1251"
BYTE_ORDER_MARK = "X'EFBBBF'"

_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'


def decode(content: str, is_utf8: str, legacy_encoding: str = LEGACY_ENCODING) -> str:
    """Decode bytes as UTF-8 if `is_utf8`, otherwise as the single-byte `legacy_encoding`.

    Spark rejects most code pages unless the session opts in, so the bytes are decoded as Latin-1
    and values 128-255 are translated to the code page's characters.
    """
    high_bytes = bytes(range(128, 256))
    latin1_chars = string_literal(high_bytes.decode("latin-1"))
    legacy_chars = string_literal(high_bytes.decode(legacy_encoding, errors="replace"))
    return (
        f"IF({is_utf8}, CAST({content} AS string),"
        f" translate(decode({content}, 'ISO-8859-1'), {latin1_chars}, {legacy_chars}))"
    )


def split_fields(line: str, empty_is_null: bool = False) -> str:
    """Split a line into an array of unquoted fields. A quoted field may contain `;` and `""`.

    With `empty_is_null`, an unquoted empty field becomes null; a quoted empty string is preserved.
    """
    quoted_value = """replace(substr(cell, 2, length(cell) - 2), '""', '"')"""
    unquoted_value = "nullif(cell, '')" if empty_is_null else "cell"
    quote_aware_split = (
        f"transform(regexp_extract_all(concat({line}, ';'), '({_QUOTED_FIELD_PATTERN}|[^;]*);', 1),"
        rf" cell -> IF(cell RLIKE r'^{_QUOTED_FIELD_PATTERN}\z', {quoted_value}, {unquoted_value}))"
    )
    if empty_is_null:
        return quote_aware_split
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, ';', -1))"""
