"""Test the corpus pipeline on synthetic documents with low-quality text, duplicates and a fake email."""

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerloom.llm import bpe
from ledgerloom.llm.queries import load_multilingual_codec
from ledgerloom.sources.scratch import Staged
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_junk,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.support import to_multiset

JUNK_IDS = set(range(0, 200, 5))
TEXTS = [
    (generate_junk if n in JUNK_IDS else generate_prose)(n, 120) for n in range(200)
]
TEXTS[1] = generate_prose(1, 4000)
TEXTS[2] += " Write to nobody@example.org."
TEXTS += [TEXTS[3], f"{TEXTS[1]} more."]
SOURCES = ["small" if n < 40 else "large" for n in range(len(TEXTS))]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = table(TEXTS, source=SOURCES)
    docs = docs.append_column("n_chars", pc.utf8_length(docs["text"]).cast(pa.int64()))
    pq.write_table(docs, corpus_dir / "documents.parquet")
    labels = {
        "doc_id": range(150),
        "quality": [int(n not in JUNK_IDS) for n in range(150)],
    }
    pq.write_table(pa.table(labels), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def small_source_share(rows) -> float:
    word_counts = [len(row.text.split()) for row in rows]
    return sum(
        n for n, row in zip(word_counts, rows, strict=True) if row.source == "small"
    ) / sum(word_counts)


def test_each_stage_transforms_input_and_run_chains_stages(spark, folder):
    docs = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = Staged(stage(spark, docs, folder)).rows
        assert docs.dtypes == input_df.dtypes
        stage_outputs.append(docs.collect())
    filtered, deduplicated, redacted, mixed = stage_outputs

    assert {row.doc_id for row in filtered} == set(range(202)) - JUNK_IDS
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        set(range(200)) - JUNK_IDS
    )
    (redacted_row,) = set(redacted) - set(deduplicated)
    assert redacted_row.text.endswith(
        " Write to <EMAIL>."
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert len(redacted) == len(deduplicated) and set(mixed) < set(redacted)
    assert small_source_share(redacted) + 0.05 < small_source_share(mixed) < 0.5

    decoded_df = bpe.decode(
        corpus_pipeline.run(spark, folder), load_multilingual_codec(spark)
    )
    assert to_multiset(decoded_df.select("doc_id", "decoded")) == to_multiset(
        (row.doc_id, row.text.encode()) for row in mixed
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, folder, name
):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 60_000)] * 2
    base_df = documents(
        spark, texts, [None, *range(1, 10)] * 2, source=[None, "a"] * 10
    )
    docs = with_clashing_columns(
        base_df, "score", "spans", "epoch", "progress", "ids", "n_tokens"
    )
    result_df = STAGES[name](spark, docs, folder)
    if name == "byte_pair_encoding":
        assert to_multiset(result_df.select("doc_id")) == to_multiset(
            docs.select("doc_id")
        )
    else:
        assert result_df.dtypes == docs.dtypes
        output_rows = set(to_multiset(result_df.drop("attributes")))
        assert output_rows and output_rows <= set(to_multiset(docs.drop("attributes")))
    assert STAGES[name](spark, docs.limit(0), folder).collect() == []
