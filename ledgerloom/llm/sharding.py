"""Uniform random shuffle into shards whose row counts differ by at most one.

Input rows are grouped into blocks. A hypergeometric matrix gives the exact number of rows each
block sends to each cell (a contiguous range of a shard). Rows are permuted within each block,
distributed by those counts, and permuted again within each cell. No task holds more than one block
or cell, regardless of the shard count.

Blocks are derived from the stored files or the ids, never from Spark's input partitioning, so row
placement is deterministic across task retries.
"""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.columns import pack_columns, unpack_columns
from ledgerloom.llm.hypergeometric import CommunicationMatrix
from ledgerloom.operators.frames import broadcast_if_small, summarise
from ledgerloom.sources.scratch import Staged

ROWS_PER_BLOCK = 20_000
# Once `MAX_BLOCKS` is reached, blocks grow past their target size. This bounds the counts sent to
# every task.
MIN_BLOCKS, MAX_BLOCKS = 24, 1 << 17


def shuffle_table(
    spark: SparkSession,
    path: str,
    num_shards: int,
    seed: int = 0,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Shuffle a Parquet table, adding zero-based, contiguous `shard` and `slot` columns.

    Each block is a contiguous range of the input files, so it is permuted map-side and each row is
    shuffled once. The result is deterministic for the same files. Placement ignores column values:
    duplicate rows and rows with null ids or texts get their own slots and cause no skew.

    Each output partition is a contiguous range of one shard, in slot order. Remainder rows go to
    the first shards. With fewer rows than shards, the last shards are empty.
    """
    docs = spark.read.parquet(path)
    metadata = docs.metadataColumn("_metadata")
    packed = pack_columns(docs, file=metadata["file_path"], index=metadata["row_index"])
    files = Staged(
        summarise(packed, ["file"], "count(*) AS size").selectExpr(
            "*", "sum(size) OVER (ORDER BY file) - size AS before"
        ),
        count="count(*)",
        total="coalesce(sum(size), 0)",
    )
    num_rows = files.figures["total"]
    num_blocks = _compute_block_count(num_rows, rows_per_block)
    block_size = math.ceil(num_rows / num_blocks) or 1
    indexed = packed.join(
        broadcast_if_small(files.rows, files.figures["count"]), "file"
    ).selectExpr(
        "row",
        f"(before + index) DIV {block_size} AS block",
        f"(before + index) % {block_size} AS place",
    )
    block_sizes = np.diff(np.minimum(np.arange(num_blocks + 1) * block_size, num_rows))
    return _shuffle_blocks(indexed, block_sizes, num_shards, seed)


def shuffle_into_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Shuffle a DataFrame like `shuffle_table`, with an extra shuffle to form blocks by `doc_id`.

    The result is independent of input partitioning. Duplicate rows and null ids get their own
    slots, but all rows with the same id start in the same block.
    """
    num_blocks = _compute_block_count(docs.count(), rows_per_block)
    packed = pack_columns(
        docs,
        block=F.pmod(_seeded_hash(seed, "block", "doc_id"), num_blocks).cast("int"),
        id=F.col("doc_id"),
    )
    row_counts = dict(packed.groupBy("block").count().collect())
    window = Window.partitionBy("block").orderBy(
        "id", F.xxhash64(F.col("row").cast("string"))
    )
    indexed = packed.repartitionById(num_blocks, "block").select(
        "row", "block", (F.row_number().over(window) - 1).alias("place")
    )
    block_sizes = np.array([row_counts.get(block, 0) for block in range(num_blocks)])
    return _shuffle_blocks(indexed, block_sizes, num_shards, seed)


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write a new Parquet table partitioned by shard, with file names sorting in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _compute_block_count(num_rows: int, rows_per_block: int) -> int:
    return min(max(math.ceil(num_rows / rows_per_block), MIN_BLOCKS), MAX_BLOCKS)


def _seeded_hash(seed: int, salt: str, *cols: str) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(salt), *cols)


def _shuffle_blocks(
    df: DataFrame, block_sizes: np.ndarray, num_shards: int, seed: int
) -> DataFrame:
    """Assign each packed row to a cell by its `block` and `place`, then permute within cells."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    cells_per_shard = math.ceil(len(block_sizes) / num_shards)
    shard_sizes = (
        block_sizes.sum() + num_shards - 1 - np.arange(num_shards)
    ) // num_shards
    cell_bounds = (
        np.outer(shard_sizes, np.arange(cells_per_shard + 1)) // cells_per_shard
    )
    matrix = CommunicationMatrix(block_sizes, np.diff(cell_bounds).ravel(), seed)
    first_slots = cell_bounds[:, :-1].ravel()

    @F.arrow_udf("struct<cell: int, first_slot: bigint>")
    def destination_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_destinations = lru_cache(maxsize=2)(matrix.destinations)
        for batch in batches:
            blocks, offsets = map(np.asarray, batch)
            cells = np.empty(len(offsets), np.int32)
            for block in np.unique(blocks).tolist():
                mask = blocks == block
                cells[mask] = get_destinations(block)[offsets[mask]]
            yield pa.StructArray.from_arrays(
                [cells, first_slots[cells]], ["cell", "first_slot"]
            )

    row_key = ("block", "place")
    window = Window.partitionBy("cell").orderBy(
        _seeded_hash(seed, "in cell", *row_key), *row_key
    )
    sharded = (
        df.withColumn("destination", destination_udf(*row_key))
        .select("row", *row_key, "destination.*")
        .repartitionById(num_shards * cells_per_shard, "cell")
        .withColumn("shard", F.expr(f"int(cell DIV {cells_per_shard})"))
        .withColumn("slot", F.col("first_slot") + F.row_number().over(window) - 1)
    )
    return unpack_columns(sharded, "shard", "slot")
