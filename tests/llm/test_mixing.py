"""Test that temperature mixing meets its entropy target, epoch limit and per-source quotas."""

import math
from collections import Counter

import pytest

from ledgerloom.llm.mixing import MixingConfig, mix_sources
from tests.llm.corpora import documents, with_clashing_columns
from tests.support import to_multiset

SOURCES = ["web"] * 1500 + ["books"] * 300 + [None] * 90 + ["poems"] * 20
TEXTS = ["word " * (1 + n * 7 % 20) for n in range(len(SOURCES))]


def count_words_per_source(rows) -> Counter:
    word_counts = Counter()
    for source, text in rows:
        word_counts[source] += len((text or "").split())
    return word_counts


BASELINE_WORD_COUNTS = count_words_per_source(zip(SOURCES, TEXTS, strict=True))


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, TEXTS, source=SOURCES)


def test_weights_match_target_entropy_and_sample_matches_weights(docs):
    config = MixingConfig(entropy=1.1, max_epochs=50, token_budget=15_000)
    mix = mix_sources(docs, config)
    raw_weights = {
        source: count**mix.exponent for source, count in BASELINE_WORD_COUNTS.items()
    }
    weights = {
        source: raw / sum(raw_weights.values()) for source, raw in raw_weights.items()
    }
    assert dict(mix.weights.select("source", "weight").collect()) == pytest.approx(
        weights
    )
    assert -sum(w * math.log(w) for w in weights.values()) == pytest.approx(
        1.1, abs=1e-5
    )

    rows = mix.documents.collect()
    word_counts = count_words_per_source((row.source, row.text) for row in rows)
    first_half_counts = count_words_per_source(
        (row.source, row.text) for row in rows if row.progress < 0.5
    )
    sample_counts = Counter(row.doc_id for row in rows)
    for source, weight in weights.items():
        assert word_counts[source] == pytest.approx(15_000 * weight, abs=10.5)
        assert first_half_counts[source] == pytest.approx(
            word_counts[source] / 2, rel=0.15
        )
        source_sample_counts = [
            sample_counts[doc_id]
            for doc_id, name in enumerate(SOURCES)
            if name == source
        ]
        assert max(source_sample_counts) - min(source_sample_counts) <= 1
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    assert to_multiset(
        mix_sources(docs.repartition(7), config).documents
    ) == to_multiset(rows)


def test_max_epochs_takes_precedence_over_target_entropy(docs):
    mix = mix_sources(docs, MixingConfig(entropy=math.log(4), max_epochs=3))
    poems = mix.weights.filter("source = 'poems'").first()
    assert 0 < mix.exponent < 1 and poems.quota == 3 * poems.tokens
    assert max(to_multiset(mix.documents.select("doc_id")).values()) == 3
    with pytest.raises(ValueError, match="epochs"):
        mix_sources(
            docs,
            MixingConfig(max_epochs=3, token_budget=4 * BASELINE_WORD_COUNTS.total()),
        )


def test_noop_mix_preserves_rows_and_columns(docs):
    wide_df = with_clashing_columns(docs, "tokens", "weight", "rank", "block", "EPOCH")
    mixed_df = mix_sources(wide_df, MixingConfig(entropy=0)).documents
    assert mixed_df.columns == [*(c.lower() for c in wide_df.columns), "progress"]
    assert to_multiset(mixed_df.select("doc_id", "weight", "epoch")) == to_multiset(
        (doc_id, "extra", 0) for doc_id in range(len(TEXTS))
    )


def test_handles_empty_duplicate_and_very_long_documents(spark):
    texts = [None, "", "a b", "a b", "c " * 300_000, None]
    docs = documents(spark, texts, [1, 2, None, None, 3, 4], source=[*"eeaabb"])
    actual = to_multiset(
        mix_sources(docs)
        .documents.filter("text IS NOT NULL")
        .select("source", "doc_id")
    )
    assert actual == {("a", None): 8, ("b", 3): 1}
    assert mix_sources(docs.filter("source = 'e'")).documents.collect() == []
    assert mix_sources(documents(spark, [], source=[])).documents.collect() == []
