"""Tests for the quality classifier: holdout accuracy and vectorized tree traversal."""

import math

import numpy as np
import pytest

from ledgerloom.llm.boosted_trees import BoostingParams, fit_forest
from ledgerloom.llm.quality_classifier import drop_low_quality, score, train
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_junk,
    generate_prose,
    with_clashing_columns,
)
from tests.support import to_multiset, make_df

LABELS_SCHEMA = "doc_id bigint, quality int"
QUALITY_LABELS = [int(n % 4 > 0) for n in range(400)]
TEXTS = [
    (generate_prose if label else generate_junk)(n, 20 + n % 90)
    for n, label in enumerate(QUALITY_LABELS)
]


@pytest.fixture(scope="module")
def forest(spark):
    edge_case_labels = [(None, 1), (1, None), (2, 7), (3, 1), (10**6, 0)]
    labels = make_df(
        spark, LABELS_SCHEMA, [*enumerate(QUALITY_LABELS[:300]), *edge_case_labels]
    )
    return train(
        with_clashing_columns(documents(spark, TEXTS), "quality", "lot"), labels
    )


def test_forest_learns_xor_and_matches_reference_traversal():
    features = np.random.default_rng(1).normal(size=(4000, 5)).astype(np.float32)
    labels = ((features[:, 1] > 0.3) ^ (features[:, 3] > -0.2)).astype(int)
    model = fit_forest(
        features[:3000], labels[:3000], BoostingParams(trees=30, depth=3)
    )
    assert ((model.predict(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.97

    def reference_predict(row) -> float:
        margin = model.bias
        for tree in range(30):
            node = 0
            while node < 7:
                goes_right = (
                    row[model.feature[tree, node]] > model.threshold[tree, node]
                )
                node = 2 * node + (2 if goes_right else 1)
            margin += model.leaf_value[tree, node - 7]
        return 1 / (1 + math.exp(-margin))

    assert model.predict(features[-50:]) == pytest.approx(
        list(map(reference_predict, features[-50:]))
    )


def test_classifies_unlabelled_documents(spark, forest):
    filtered_df = drop_low_quality(
        documents(spark, TEXTS).filter("doc_id >= 300"), forest
    )
    assert to_multiset(filtered_df) == to_multiset(
        (n, TEXTS[n]) for n in range(300, 400) if QUALITY_LABELS[n]
    )


def test_edge_case_rows_are_scored_from_text_only(spark, forest):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 100_000)] * 2
    docs = with_clashing_columns(documents(spark, texts, [None] * len(texts)), "score")
    rows = score(docs, forest).collect()
    assert (
        len(rows) == len(texts)
        and len({(row.text or "", row.score) for row in rows}) == 9
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert drop_low_quality(docs, forest).dtypes == docs.dtypes
    assert score(documents(spark, []), forest).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs, labels = documents(spark, TEXTS), make_df(
        spark, LABELS_SCHEMA, [(n, 1) for n in range(400)]
    )
    assert train(docs, labels, max_rows=20).bias == pytest.approx(math.log(20.5 / 0.5))
    labels = make_df(spark, LABELS_SCHEMA, list(enumerate(QUALITY_LABELS)))
    first, second = (train(docs.repartition(n), labels, max_rows=50) for n in (1, 5))
    assert (first.leaf_value == second.leaf_value).all()


def test_model_trained_without_labels_scores_one_half(spark):
    untrained_model = train(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert {
        row.score
        for row in score(documents(spark, EDGE_CASE_TEXTS), untrained_model).collect()
    } == {0.5}
