"""Test the exclusive array scan shared by several operators."""

from itertools import accumulate

from pyspark.sql import functions as F

from ledgerloom.llm.columns import exclusive_scan


def test_exclusive_scan_accumulates_across_block_boundaries(spark):
    arrays = [list(range(1, length + 1)) for length in (0, 1, 127, 128, 129, 700)]
    df = spark.createDataFrame([(values,) for values in arrays], "values array<int>")
    actual = df.select(
        exclusive_scan(F.col("values"), lambda acc, x: acc + x)
    ).collect()
    assert [prefix_sums for (prefix_sums,) in actual] == [
        [0, *accumulate(values)][:-1] for values in arrays
    ]
