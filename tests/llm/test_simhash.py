"""Tests for SimHash fingerprints and the trie join against brute-force references."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerloom.llm.hamming_trie import find_close_pairs
from ledgerloom.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import to_multiset, make_df


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints: list[int], max_distance: int) -> list[int]:
    """Label each fingerprint with the smallest index in its connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(fingerprints))
    while (
        (new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        < labels
    ).any():
        labels = new_labels
    return labels.tolist()


def generate_similar_fingerprints(seed: int, count: int) -> list[int]:
    """Generate fingerprints by flipping bits of earlier ones, producing chains and near misses."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, 2**63, 0x0123456789ABCDEF]
    while len(fingerprints) < count:
        bits_to_flip = rng.sample(range(64), rng.choice([0, 1, 2, 2, 3, 3, 4, 30]))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return fingerprints


def collect_component_ids(
    spark, fingerprints: list[int], max_distance: int, **options
) -> list[int]:
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = make_df(spark, "doc_id bigint, fingerprint bigint", list(enumerate(signed)))
    rows = group_fingerprints(df, max_distance, **options).collect()
    return [row.component_id for row in sorted(rows)]


@pytest.mark.parametrize("budget", [0, 1, 2, 5])
def test_trie_search_from_root_finds_each_close_pair_once(budget):
    fingerprints = np.unique(
        np.array(generate_similar_fingerprints(budget, 3000), np.uint64)
    )
    root = np.array([[0], [len(fingerprints)], [0], [len(fingerprints)], [0]], np.int32)
    actual = np.hstack(
        [np.array(pairs) for pairs in find_close_pairs(fingerprints, root, 0, budget)]
    )
    expected = np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= budget, 1)
    )
    assert to_multiset(actual.T.tolist()) == to_multiset(expected.tolist())


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_groups_match_brute_force(spark, max_distance):
    fingerprints = generate_similar_fingerprints(7, 1200)
    assert collect_component_ids(
        spark, fingerprints, max_distance
    ) == reference_components(fingerprints, max_distance)


def test_splitting_oversized_node_pairs_preserves_components(spark):
    rng = random.Random(3)
    varying_bits = [*range(39, 43), *range(35, 38), *range(18, 22), 60, 63]
    fingerprints = [
        sum(rng.getrandbits(1) << bit for bit in varying_bits) for _ in range(120)
    ]
    expected = reference_components(fingerprints, 2)
    assert 10 < len(set(expected)) < 100
    assert collect_component_ids(spark, fingerprints, 2, rows_per_task=4) == expected


def test_fingerprints_and_groups_for_edge_case_and_long_texts(spark):
    long_text = generate_prose(1, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} more",
        "TWO\n Words",
        "a a a a b",
        "É é",
        *["copy"] * 30,
    ]
    fingerprints = list(map(reference_fingerprint, texts))
    rows = sorted(find_near_duplicate_groups(documents(spark, texts)).collect())
    assert [row.fingerprint % 2**64 for row in rows] == fingerprints
    assert [row.component_id for row in rows] == reference_components(fingerprints, 2)
    assert rows[texts.index(f"{long_text} more")].component_id == texts.index(long_text)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(5, "a b c"), (3, "A B C"), (3, "A B C"), (None, "a b c"), (None, "alone")]
    rows += [(8, None), (9, ""), (4, "other")]
    ids, texts = zip(*rows, strict=True)
    base_df = documents(spark, texts, ids)
    docs = with_clashing_columns(base_df, "fingerprint", "component_id", "copy")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text", "copy")) == to_multiset(
        (*row, "extra")
        for row in [(3, "A B C"), (None, "alone"), (8, None), (4, "other")]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
