"""A lookup join that tolerates arbitrarily skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 10_000


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    count_column: str,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Join `df` to a materialised `lookup` with one row per `key` and its frequency in `count_column`.

    A key is hot if it accounts for more than 1 / `max_hot_keys` of all rows, so there are fewer
    than `max_hot_keys` of them. Hot keys use a broadcast join, and only the remaining rows are
    shuffled. The join is null-safe. Unmatched rows and `count_column` are dropped.
    """
    num_keys, total_rows = lookup.agg(F.count("*"), F.sum(count_column)).first()
    lookup = lookup.withColumnRenamed(key, "_key")
    join_condition = F.col(key).eqNullSafe(F.col("_key"))
    if num_keys <= max_hot_keys:
        return df.join(F.broadcast(lookup), join_condition).drop("_key", count_column)
    is_hot = F.col(count_column) > total_rows // max_hot_keys
    hot_lookup = F.broadcast(lookup.filter(is_hot))
    cold_joined = df.join(hot_lookup, join_condition, "left_anti").join(
        lookup.filter(~is_hot), join_condition
    )
    return (
        df.join(hot_lookup, join_condition)
        .unionByName(cold_joined)
        .drop("_key", count_column)
    )
