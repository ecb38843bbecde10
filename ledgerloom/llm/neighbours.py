"""Nearest neighbour search by inner product, as a block matrix join of queries and candidates.

Each pair of blocks is a bounded unit of work, pruned in int8 and rescored in double precision.
Pruning uses proven error bounds, so the result matches a brute-force search.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from itertools import batched, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.int8_tiles import top_k_inner_products
from ledgerloom.operators.frames import summarise
from ledgerloom.sources.scratch import Staged

_ROWS_PER_BATCH = 10_000


def find_nearest_neighbours(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    values_per_block: int = 1 << 20,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. A query never matches its own id or vectors of a
    different dimension. Ties go to the smaller id. Rows are ignored if the id is null, or the
    vector is null, empty, all zeros or contains a null or non-finite value. Duplicate ids keep
    the greatest vector in array order. Empty input returns no rows.

    Each side is shuffled once per block of the other, so larger blocks trade memory for less I/O.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _stage_valid_vectors(queries_df)
    candidates = _stage_valid_vectors(candidates_df)
    block_counts = {
        name: max(1, math.ceil(side.figures["cells"] / values_per_block))
        for name, side in (("query_block", queries), ("candidate_block", candidates))
    }

    def group_by_block_pair(side: Staged, block_col: str, other_block_col: str):
        return side.rows.selectExpr(
            "*",
            f"pmod(xxhash64(vec_id), {block_counts[block_col]}) AS {block_col}",
            f"explode(sequence(0L, {block_counts[other_block_col] - 1})) AS {other_block_col}",
        ).groupBy("width", *block_counts)

    def search_block_pair(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search_block(left, right, k)

    return (
        group_by_block_pair(queries, "query_block", "candidate_block")
        .cogroup(group_by_block_pair(candidates, "candidate_block", "query_block"))
        .applyInArrow(
            search_block_pair,
            "query_id bigint, ids array<bigint>, scores array<double>",
        )
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            lambda batches: _merge_top_k(batches, k),
            "query_id bigint, rank int, vec_id bigint, score double",
        )
    )


def _stage_valid_vectors(vectors_df: DataFrame) -> Staged:
    valid_df = vectors_df.select(F.col("vec_id").cast("bigint"), "embedding").filter(
        "vec_id IS NOT NULL"
        " AND forall(embedding, value -> abs(value) < double('inf'))"
        " AND exists(embedding, value -> value != 0)"
    )
    deduplicated_df = summarise(valid_df, ["vec_id"], "max(embedding) AS embedding")
    return Staged(
        deduplicated_df.withColumn("width", F.size("embedding")),
        cells="coalesce(sum(width), 0)",
    )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return one row per query with its top `k` candidates from this block, best first."""
    query_ids, results = [], []
    if queries.num_rows and candidates.num_rows:
        query_ids = queries["vec_id"].to_numpy()
        results = list(
            top_k_inner_products(
                *_block_to_numpy(queries), *_block_to_numpy(candidates), k
            )
        )
    return pa.table(
        {
            "query_id": pa.array(query_ids, pa.int64()),
            "ids": pa.array([ids for ids, _ in results], pa.list_(pa.int64())),
            "scores": pa.array(
                [scores for _, scores in results], pa.list_(pa.float64())
            ),
        }
    )


def _block_to_numpy(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = block["embedding"].combine_chunks().flatten().to_numpy()
    return block["vec_id"].to_numpy(), values.astype(np.float64).reshape(
        block.num_rows, -1
    )


def _merge_top_k(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Heap-merge each query's sorted runs one at a time, keeping at most `k` entries."""

    def iter_ranked_rows() -> Iterator[tuple]:
        runs = (run for batch in batches for run in batch.to_pylist())
        for query_id, query_runs in groupby(runs, itemgetter("query_id")):
            top_k = []
            for run in query_runs:
                entries = zip(
                    (-score for score in run["scores"]), run["ids"], strict=True
                )
                top_k = list(islice(heapq.merge(top_k, entries), k))
            for rank, (negated_score, vec_id) in enumerate(top_k, 1):
                yield query_id, rank, vec_id, -negated_score

    row_type = pa.struct(
        {
            "query_id": pa.int64(),
            "rank": pa.int32(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
        }
    )
    for rows in batched(iter_ranked_rows(), _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
