"""Column expressions shared by several operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\v\f\r"

_SCAN_BLOCK_SIZE = 128


def text_or_empty(column_name: str = "text") -> Column:
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on `WHITESPACE`. A single-character delimiter avoids regex matching."""
    for char in WHITESPACE.replace(" ", ""):
        text = F.replace(text, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark otherwise re-evaluates an expression referenced in a lambda for every array element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array with `combine`, starting from 0.

    Appending to an array copies it, so long arrays are scanned in blocks.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
            lambda acc: F.slice(acc, 1, F.size(acc) - 1),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_SCAN_BLOCK_SIZE)
        )
        return F.transform(
            starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        return F.flatten(F.zip_with(blocks, scan(totals, F.lit(0)), scan))

    return let(let(values, split_into_blocks), scan_blocks)


def pack_columns(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct and add `extra_columns` without name collisions."""
    aliased = (column.alias(name) for name, column in extra_columns.items())
    return rows.select(F.struct("*").alias("row"), *aliased)


def unpack_columns(rows: DataFrame, *extra_names: str) -> DataFrame:
    """Reverse `pack_columns`. Columns in `extra_names` are kept, replacing any of the same name."""
    names = rows.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    return rows.select(
        *(columns | {name: F.col(name) for name in extra_names}).values()
    )
