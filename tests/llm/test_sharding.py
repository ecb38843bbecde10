"""Tests for exact shard sizes and uniform, deterministic shuffling."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm.hypergeometric import (
    CommunicationMatrix,
    sample_multivariate_hypergeometric,
)
from ledgerloom.llm.sharding import shuffle_into_shards, shuffle_table, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, table, with_clashing_columns
from tests.support import to_multiset, max_partition_size, override_spark_conf


def expected_shard_positions(num_rows: int, num_shards: int) -> Counter:
    return to_multiset((n % num_shards, n // num_shards) for n in range(num_rows))


def to_dense_array(matrix: CommunicationMatrix) -> np.ndarray:
    return np.array([matrix.row(block) for block in range(len(matrix.block_sizes))])


def test_separately_sampled_matrix_rows_match_marginals_at_scale():
    block_sizes = np.array([4, 0, 1, 3, 2]) * 10**10
    cell_sizes = np.array([5, 5, 0]) * 10**10
    matrix = to_dense_array(CommunicationMatrix(block_sizes, cell_sizes, seed=-3))
    assert (matrix.sum(axis=1) == block_sizes).all() and (
        matrix.sum(axis=0) == cell_sizes
    ).all()
    assert matrix == pytest.approx(
        np.outer(block_sizes / block_sizes.sum(), cell_sizes), rel=1e-3
    )


def test_matrix_distribution_matches_uniform_permutation():
    block_sizes = np.array([2, 1, 3])
    cell_sizes = np.array([3, 2, 1])
    num_samples = 4000
    counts = Counter(
        tuple(to_dense_array(CommunicationMatrix(block_sizes, cell_sizes, s)).flat)
        for s in range(num_samples)
    )
    marginal_factor = math.prod(
        map(math.factorial, [*block_sizes, *cell_sizes])
    ) / math.factorial(6)
    probabilities = {
        matrix: marginal_factor / math.prod(map(math.factorial, matrix))
        for matrix in counts
    }
    assert sum(probabilities.values()) == pytest.approx(1)
    for matrix, probability in probabilities.items():
        assert abs(counts[matrix] - num_samples * probability) < 4 * math.sqrt(
            num_samples * probability
        )


def test_samples_have_hypergeometric_variance():
    rng = np.random.default_rng(1)
    samples = [
        sample_multivariate_hypergeometric(rng, np.array([300, 700]), 900)[0]
        for _ in range(3000)
    ]
    assert np.var(samples) == pytest.approx(900 * 0.3 * 0.7 * 100 / 999, rel=0.1)


def test_shards_are_balanced_shuffled_and_independent_of_partitioning(spark, tmp_path):
    docs = documents(spark, ["copy" if n % 3 else str(n) for n in range(3001)])
    sharded_df = shuffle_into_shards(docs, 3, rows_per_block=100)
    ids, _, shards, slots = map(np.array, zip(*sharded_df.collect(), strict=True))
    assert to_multiset(zip(shards, slots, strict=True)) == expected_shard_positions(
        3001, 3
    )
    assert sorted(ids) == list(range(3001))
    assert np.abs(np.corrcoef([ids, shards, slots])[0, 1:]).max() < 0.06
    assert to_multiset(
        shuffle_into_shards(docs.repartition(5), 3, rows_per_block=100)
    ) == to_multiset(sharded_df)

    write_shards(sharded_df, str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=1").glob("part-*"))
    slots_per_file = [pq.read_table(file)["slot"].to_pylist() for file in files]
    assert (
        sum(slots_per_file, []) == list(range(1000))
        and max(map(len, slots_per_file)) <= 100
    )


def test_edge_case_rows_get_unique_shard_positions(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "long " * 10**6]
    base_df = documents(spark, texts, [None, 7] * len(EDGE_CASE_TEXTS) + [7])
    sharded_df = shuffle_into_shards(
        with_clashing_columns(base_df, "block", "cell", "slot"), 24
    )
    rows = sharded_df.select("doc_id", "text", "cell", "shard", "slot").collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        base_df.selectExpr("*", "'extra'")
    )
    assert to_multiset(row[3:] for row in rows) == expected_shard_positions(
        len(texts), 24
    )


def test_row_to_cell_assignments_are_uniformly_distributed():
    block_sizes = np.array([3, 1])
    cell_sizes = np.array([2, 1, 1])
    num_samples = 3600
    matrices = (
        CommunicationMatrix(block_sizes, cell_sizes, seed)
        for seed in range(num_samples)
    )
    counts = Counter(
        (*matrix.destinations(0), *matrix.destinations(1)) for matrix in matrices
    )
    assert len(counts) == 12
    assert all(abs(count - 300) < 4 * math.sqrt(300) for count in counts.values())


def test_shuffle_table_uses_one_exchange_and_is_independent_of_file_splits(
    spark, tmp_path, capsys
):
    for name, ids in {"a b": range(2500), "empty": [], "c": range(2500, 3001)}.items():
        pq.write_table(
            table(list(map(str, ids)), ids), tmp_path / name, row_group_size=70
        )
    sharded_df = shuffle_table(spark, str(tmp_path), 3, rows_per_block=100)
    sharded_df.explain("formatted")
    assert len(re.findall(r"\) Exchange", capsys.readouterr().out)) == 1
    rows = sharded_df.collect()
    ids, _, shards, slots = map(np.array, zip(*rows, strict=True))
    assert to_multiset(zip(shards, slots, strict=True)) == expected_shard_positions(
        3001, 3
    )
    assert sorted(ids) == list(range(3001))
    assert np.abs(np.corrcoef([ids, shards, slots])[0, 1:]).max() < 0.06
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
        assert to_multiset(
            shuffle_table(spark, str(tmp_path), 3, rows_per_block=100)
        ) == to_multiset(rows)


def test_shuffle_table_avoids_skew_on_duplicate_rows(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "long " * 10**6, *["copy"] * 2000]
    base_df = documents(spark, texts, [None] * len(texts))
    docs = with_clashing_columns(
        base_df, "_metadata", "file", "index", "before", "slot"
    )
    docs.write.parquet(str(tmp_path / "docs"))
    sharded_df = shuffle_table(spark, str(tmp_path / "docs"), 2, rows_per_block=50)
    rows = sharded_df.select("doc_id", "text", "_metadata", "shard", "slot").collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        base_df.selectExpr("*", "'extra'")
    )
    assert to_multiset(row[3:] for row in rows) == expected_shard_positions(
        len(texts), 2
    )
    assert max_partition_size(sharded_df) <= 50


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert shuffle_into_shards(documents(spark, []), 24).collect() == []
    pq.write_table(table([]), tmp_path / "empty")
    assert shuffle_table(spark, str(tmp_path), 24).collect() == []
