"""Compact encoding of decimal amounts to reduce shuffle size.

A decimal of up to 18 digits takes 8 bytes in a row and a wider one takes 24, even when null.
A null string takes 8, so the rare value that needs more digits is encoded as a string.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

_MAX_COMPACT_PRECISION = 18
_WIDE_COLUMN_PREFIX = "_wide_"


def pack_decimals(df: DataFrame) -> DataFrame:
    """Downcast each wide decimal, moving values that don't fit to a string overflow column."""
    select_exprs, overflow_exprs = [], []
    for field in df.schema:
        name, dtype = f"`{field.name}`", field.dataType
        if (
            isinstance(dtype, DecimalType)
            and dtype.scale <= _MAX_COMPACT_PRECISION < dtype.precision
        ):
            narrow_expr = (
                f"try_cast({name} AS decimal({_MAX_COMPACT_PRECISION},{dtype.scale}))"
            )
            select_exprs.append(f"{narrow_expr} AS {name}")
            overflow_column = (
                f"`{_WIDE_COLUMN_PREFIX}{dtype.precision}_{dtype.scale}_{field.name}`"
            )
            overflow_exprs.append(
                f"IF({narrow_expr} IS NULL, string({name}), NULL) AS {overflow_column}"
            )
        else:
            select_exprs.append(name)
    return df.selectExpr(*select_exprs, *overflow_exprs)


def unpacked(df: DataFrame) -> DataFrame:
    """Reverse `pack_decimals`, restoring the original values and types."""
    select_exprs = {
        name: f"`{name}`"
        for name in df.columns
        if not name.startswith(_WIDE_COLUMN_PREFIX)
    }
    for column in df.columns:
        if match := re.fullmatch(rf"{_WIDE_COLUMN_PREFIX}(\d+)_(\d+)_(.+)", column):
            precision, scale, name = match.groups()
            wide_expr = f"CAST(`{column}` AS decimal({precision},{scale}))"
            select_exprs[name] = f"coalesce({wide_expr}, `{name}`) AS `{name}`"
    return df.selectExpr(*select_exprs.values())
