"""Key-based deduplication, filtering and upserts for merging a batch into stored rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.frames import MAX_BROADCAST_ROWS, summarise
from ledgerloom.sources.scratch import Staged


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [column for column in df.columns if column not in key]
    latest_expr = f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order_by)})) AS latest"
    return summarise(df, key, latest_expr).selectExpr(
        *(
            column if column in key else f"latest.{column} AS {column}"
            for column in df.columns
        )
    )


def conflicting_keys(
    df: DataFrame, key: Sequence[str], columns: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Return the keys whose rows differ in `columns` (null-safe), with any `agg_exprs`."""
    values = f"struct({', '.join(columns)})"
    conflict_expr = f"min({values}) != max({values}) AS _differ"
    return (
        summarise(df, key, conflict_expr, *agg_exprs).filter("_differ").drop("_differ")
    )


def upsert(
    target: DataFrame, batch: DataFrame, key: Sequence[str], mark: str | None = None
) -> DataFrame:
    """Return `target` with the batch's new keys inserted and existing keys updated, even to null.

    The batch must have one row per key. Columns that it lacks keep their `target` values. If
    given, `mark` names an extra boolean column that flags the rows present in the batch.
    """
    update_columns = [
        column
        for column in batch.columns
        if column in target.columns and column not in key
    ]
    incoming = batch.selectExpr(*key, f"struct({', '.join(update_columns)}) AS _sent")
    merge_exprs = [
        (
            f"IF(_sent IS NULL, {column}, _sent.{column}) AS {column}"
            if column in update_columns
            else column
        )
        for column in target.columns
    ]
    flag_exprs = [f"_sent IS NOT NULL AS {mark}"] if mark else []
    return target.join(incoming, list(key), "full").selectExpr(
        *merge_exprs, *flag_exprs
    )


def build_key_filter(keys: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free filter for rows whose `key` is in `keys`, with few false positives.

    It is a single-hash Bloom filter, so the broadcast size is bounded for any number of keys.
    """
    word_index = f"pmod(xxhash64({key}) >> 6, {MAX_BROADCAST_ROWS})"
    bit_mask = f"(1L << int(xxhash64({key}) & 63))"
    bitmap = F.broadcast(
        Staged(
            summarise(keys, [f"{word_index} AS _word"], f"bit_or({bit_mask}) _bits")
        ).rows
    )
    is_set = F.expr(f"{word_index} = _word AND (_bits & {bit_mask}) != 0")
    return lambda df: df.join(bitmap, is_set, "left_semi")


def filter_new_keys(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key isn't in `target`, using null-safe equality."""
    existing_keys = target.selectExpr(
        *(f"{column} AS stored_{column}" for column in key)
    )
    join_condition = " AND ".join(f"{column} <=> stored_{column}" for column in key)
    return batch.join(existing_keys, F.expr(join_condition), "left_anti")
