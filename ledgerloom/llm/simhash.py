"""Near-duplicate document detection with SimHash (Charikar, 2002).

Exact duplicates share a fingerprint that is searched only once, so they add no search cost. Groups
are the connected components of the similarity graph over distinct fingerprints.
"""

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerloom.llm.batches import configure_arrow_batch_size
from ledgerloom.llm.columns import pack_columns, text_or_empty, unpack_columns
from ledgerloom.llm.hamming_trie import ROWS_PER_TASK, find_spanning_edges
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.frames import summarise
from ledgerloom.operators.skew import skew_join
from ledgerloom.sources.scratch import Staged

HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: bytes, shingle_words: int) -> bytes:
    """Return the bitwise majority of the shingles' XXH64 hashes as eight little-endian bytes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle
    counts, and ties leave a bit unset. Text with fewer than `shingle_words` words forms a single
    shingle, and text with no words hashes to zero.
    """
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(HASH_SEED)
    )
    votes = np.zeros(64, np.int64)
    for batch in batched(hashes, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(np.array(batch, "<u8").view(np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return np.packbits(votes > 0).tobytes()


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Return the SimHash of a non-null text column as a signed 64-bit integer."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        buffer = b"".join(simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(buffer, "<i8"))

    return simhash_udf(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum id in its group).

    Null and blank texts have fingerprint 0, which is matched like any other. Duplicate rows are
    preserved, and other columns are ignored. `component_id` is null only if every id in the group
    is null. Empty input returns no rows.
    """
    configure_arrow_batch_size(docs.sparkSession)
    fingerprints = docs.select(
        "doc_id", fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    )
    return group_fingerprints(Staged(fingerprints).rows, max_distance)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Add `component_id` to a materialized table of `doc_id` and `fingerprint`."""
    distinct = Staged(
        summarise(
            fingerprints, ["fingerprint"], "min(doc_id) AS id", "count(*) AS copies"
        )
    )
    edges = find_spanning_edges(distinct.rows, max_distance, rows_per_task)
    components = connected_components(edges.rows).withColumnRenamed(
        "node", "fingerprint"
    )
    edges.discard()
    with_roots = Staged(
        distinct.rows.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        ),
        replaces=distinct,
    )
    groups = Staged(
        summarise(
            with_roots.rows,
            ["component"],
            "min(id) AS component_id",
            "count(*) AS prints",
        )
    )
    with_component_ids = Staged(
        skew_join(with_roots.rows, groups.rows, "component", "prints").drop(
            "id", "component"
        ),
        replaces=with_roots,
    )
    groups.discard()
    return skew_join(fingerprints, with_component_ids.rows, "fingerprint", "copies")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each near-duplicate group, with all its columns.

    Null ids sort last, and ties on id are broken by text hash. Null and blank texts are treated as
    duplicates of each other.
    """
    row_key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64(text_or_empty()))
    packed = pack_columns(docs, doc_id=row_key, text=F.col("text"))
    groups = find_near_duplicate_groups(packed, shingle_words, max_distance)
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    deduplicated = (
        packed.join(groups.filter("doc_id = component_id"), "doc_id", "left_semi")
        .select("row", row_number.alias("copy"))
        .filter("copy = 1")
    )
    return unpack_columns(deduplicated)
