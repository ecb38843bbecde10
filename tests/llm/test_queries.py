"""Tests for the built-in corpus queries against reference implementations on the sample data."""

import re
import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import queries
from tests.llm.test_bpe import tiktoken_encoding
from tests.llm.test_neighbours import brute_force_neighbours
from tests.llm.test_pii import REFERENCE_DETECTORS, reference_spans
from tests.llm.test_quality_rules import METRIC_COLUMNS, reference_metrics
from tests.llm.test_sharding import expected_shard_positions
from tests.llm.test_simhash import reference_fingerprint, reference_components
from tests.llm.test_token_files import BYTE_LEVEL_TOKENIZER_PATH, reference_token_ids
from tests.support import to_multiset, run_sql


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


def read_column_by_id(folder, table_name: str, column: str) -> dict:
    table = pq.read_table(folder / f"{table_name}.parquet")
    return dict(
        sorted(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))
    )


@pytest.fixture(scope="module")
def texts(folder) -> dict:
    return {
        doc_id: text or ""
        for doc_id, text in read_column_by_id(folder, "documents", "text").items()
    }


def test_byte_pair_round_trip(spark, folder, texts):
    encoded = tiktoken_encoding().encode_ordinary_batch(list(texts.values()))
    assert to_multiset(queries.byte_pair_round_trip(spark, str(folder))) == to_multiset(
        (
            doc_id,
            len(token_ids),
            digest(",".join(map(str, token_ids))),
            digest(texts[doc_id]),
        )
        for doc_id, token_ids in zip(texts, encoded, strict=True)
    )


def test_personal_data(spark, folder, texts):
    rows = queries.personal_data(spark, str(folder)).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_DETECTORS
        ]
        assert row[1:6] == (*counts, digest(",".join(serialized_spans)))
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_token_files(spark, folder, texts):
    encoded = reference_token_ids(BYTE_LEVEL_TOKENIZER_PATH, texts.values())
    assert to_multiset(queries.token_files(spark, str(folder))) == to_multiset(
        (
            doc_id,
            end - len(token_ids),
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
        )
        for doc_id, token_ids, end in zip(
            texts, encoded, accumulate(map(len, encoded)), strict=True
        )
    )


def test_shuffled_shards(spark, folder, texts):
    rows = queries.shuffled_shards(spark, str(folder)).collect()
    assert to_multiset(
        (row.shard, row.slot) for row in rows
    ) == expected_shard_positions(len(texts), 24)
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    )


def test_nearest_vectors_have_full_recall(spark, folder):
    vectors = read_column_by_id(folder, "embeddings", "embedding")
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = to_multiset(queries.nearest_vectors(spark, str(folder)))
    assert (
        actual
        == to_multiset(expected)
        == to_multiset(run_sql(folder, queries.NEAREST_VECTORS_SQL))
    )


def test_simhash_groups(spark, folder, texts):
    doc_ids = list(texts)
    fingerprints = list(map(reference_fingerprint, texts.values()))
    assert to_multiset(queries.simhash_groups(spark, str(folder))) == to_multiset(
        (doc_id, f"{fingerprint:016x}", doc_ids[root_index])
        for doc_id, fingerprint, root_index in zip(
            doc_ids, fingerprints, reference_components(fingerprints, 2), strict=True
        )
    )


def test_quality_scores_on_held_out_labels(spark, folder):
    labels = read_column_by_id(folder, "labels", "quality")
    rows = queries.quality_scores(spark, str(folder)).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        held_out = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= 0.9


def test_quality_verdicts(spark, folder, texts):
    labels = read_column_by_id(folder, "labels", "quality")
    rows = queries.quality_verdicts(spark, str(folder)).collect()
    assert to_multiset(
        [row[name] for name in ("doc_id", *METRIC_COLUMNS)] for row in rows
    ) == to_multiset(
        (doc_id, *reference_metrics(text)) for doc_id, text in texts.items()
    )
    passed_base_rules = [row for row in rows if not row.base_failed]
    assert (
        np.mean([row.kept for row in passed_base_rules if labels.get(row.doc_id) == 1])
        > 0.99
    )
    assert (
        np.mean([row.kept for row in passed_base_rules if labels.get(row.doc_id) == 0])
        < 0.3
    )


@pytest.mark.parametrize(
    "query", [queries.personal_data, queries.temperature_mix, queries.quality_verdicts]
)
def test_native_operators_avoid_python_udfs_and_text_shuffles(
    spark, folder, query, capsys
):
    query(spark, str(folder)).explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search(
        r"Python|Pandas|Arrow|RDD|\) Exchange\nInput .*\b(text|row|words)#", plan
    )
