"""Tests for rule-based quality metrics and likelihood-ratio scoring of unseen documents."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.quality_rules import apply_rules, fit_log_ratios
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_junk,
    generate_prose,
    with_clashing_columns,
)
from tests.support import to_multiset

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text := text or "")
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab<🙂   \n\r", k=rng.randrange(400))) for _ in range(300)
    ]
    half_repeated = " ".join(map(str, [*range(38), *range(13), 99]))
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        half_repeated,
        generate_prose(1, 80_000),
        "x " * 80_000,
    ]
    docs = with_clashing_columns(documents(spark, texts), "n_words", "kept")
    neutral_ratios = fit_log_ratios(docs, is_trusted=F.lit(False), buckets=1)
    rows = (
        apply_rules(docs, neutral_ratios)
        .select("doc_id", *METRIC_COLUMNS, "kept")
        .collect()
    )
    expected = list(map(reference_metrics, texts))
    assert sorted(rows) == [
        (n, *metrics, not metrics[-1]) for n, metrics in enumerate(expected)
    ]


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    trusted = ["a b a b", None]
    raw = ["a b a b", "b c c c c", "", "a"]

    def extract_ngrams(*texts) -> list:
        return [
            g
            for text in texts
            for w in [split_words(text or "")]
            for g in (*w, *pairwise(w))
        ]

    trusted_counts = Counter(extract_ngrams(*trusted))
    raw_counts = Counter(extract_ngrams(*raw))
    scale = trusted_counts.total() / raw_counts.total()
    expected = [
        sum(
            math.log((trusted_counts[g] + 2) / ((raw_counts[g] - 1) * scale + 2))
            for g in extract_ngrams(text)
        )
        / max(len(extract_ngrams(text)), 1)
        for text in raw
    ]
    is_trusted = F.col("doc_id") < len(trusted)
    ratios = fit_log_ratios(
        documents(spark, trusted + raw), is_trusted, is_raw=~is_trusted
    )
    rows = apply_rules(documents(spark, raw), ratios).orderBy("doc_id").collect()
    assert [row.log_ratio for row in rows] == pytest.approx(expected, abs=1e-6)


def test_keeps_unseen_clean_documents_and_rejects_junk(spark):
    texts = [
        generate_junk(n, 150) if n % 5 == 0 else generate_prose(n, 150)
        for n in range(600)
    ]
    docs = documents(spark, texts)
    rows = apply_rules(
        docs, fit_log_ratios(docs, F.expr("doc_id % 5 IN (1, 2)"))
    ).collect()
    assert sum(row.base_failed for row in rows) <= 40
    assert {row.doc_id for row in rows if not row.kept} == set(range(0, 600, 5))


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    duplicates_df = documents(spark, [generate_prose(1, 60)] * 2, [None] * 2)
    empty_df = documents(spark, [])
    ratios = fit_log_ratios(duplicates_df, F.col("doc_id") > 0, buckets=8)
    unfitted_ratios = fit_log_ratios(empty_df, F.lit(True), buckets=8)
    assert (
        to_multiset(ratios.rows)
        == to_multiset(unfitted_ratios.rows)
        == to_multiset((bucket, 0) for bucket in range(8))
    )
    assert [row.kept for row in apply_rules(duplicates_df, ratios).collect()] == [
        True,
        True,
    ]
    assert apply_rules(empty_df, ratios).collect() == []
