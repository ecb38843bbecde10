"""Tests that token files store the tokenizer's exact ids in order and support random access."""

import json
import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm.memo_tokenizer import CachingTokenizer
from ledgerloom.llm.token_files import (
    TokenFileLayout,
    TokenFile,
    read_documents,
    write_token_files,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import LARGE_DATA_CONFIG
from tests.support import override_spark_conf as session_settings

BYTE_LEVEL_TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SMALL_LAYOUT = TokenFileLayout(end_id=0, sequence_length=16, sequences_per_batch=4)


def reference_token_ids(tokenizer_path: Path, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def stored(spark, folder) -> list[tuple]:
    rows = read_documents(spark, str(folder)).orderBy("start").collect()
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


@pytest.fixture(scope="module")
def tokenizers():
    """Build caching and reference tokenizers with extra merges that expose bad whitespace splits."""
    definition = json.loads(
        Tokenizer.from_file(str(BYTE_LEVEL_TOKENIZER_PATH)).to_str()
    )
    model = definition["model"]
    for pair in (["Ġ", "Ġ"], ["Ċ", "Ġ"], ["Ġ", "Ċ"], ["ĉ", "Ġ"]):
        model["vocab"]["".join(pair)] = len(model["vocab"])
        model["merges"].append(pair)
    return CachingTokenizer(json.dumps(definition)), Tokenizer.from_str(
        json.dumps(definition)
    )


FRAGMENTS = [
    *"  \n\t'sdAz09.,!é\u00a0\u0085\u2003\u3000\x1c\x7f🙂",
    "'ll",
    "<|endoftext|>",
    "<|",
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5)
)
@example(["\n", " ", "word", "a  ", "b"])
def test_caching_tokenizer_matches_reference(tokenizers, texts):
    caching_tokenizer, reference_tokenizer = tokenizers
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        caching_tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == expected
    )


def test_documents_and_sequences_round_trip_across_multiple_files(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "!" * 15,
        generate_prose(0, 40_000),
        *(generate_prose(n, n) for n in range(1, 60)),
    ]
    docs = with_clashing_columns(documents(spark, texts), "part")
    folder = tmp_path / "a folder"
    with session_settings(spark, LARGE_DATA_CONFIG):
        manifest = write_token_files(
            docs, str(BYTE_LEVEL_TOKENIZER_PATH), str(folder), SMALL_LAYOUT
        )
    # Simulate an orphan file from a lost executor; it is not listed in the manifest.
    (folder / "tokens-000000-lost.arrow").write_bytes(b"ARROW1")
    encoded = reference_token_ids(BYTE_LEVEL_TOKENIZER_PATH, texts)
    offsets = [0, *accumulate(map(len, encoded))]
    assert stored(spark, folder) == [
        (n, offsets[n], token_ids) for n, token_ids in enumerate(encoded)
    ]

    parts = manifest.orderBy("part").collect()
    corpus = np.concatenate(encoded)
    assert len(parts) > 4 and sum(part.tokens for part in parts) == len(corpus)
    for part in parts:
        file = TokenFile(str(folder / part.file))
        assert len(file) == part.sequences
        for index in (len(file) // 2, 0, len(file) - 1):
            sequence, mask = file[index]
            unpadded_ids = corpus[part.first_token :][: part.tokens][16 * index :][
                :16
            ].tolist()
            assert sequence.tolist() == unpadded_ids + [0] * (16 - len(unpadded_ids))
            assert mask.to_pylist() == [n < len(unpadded_ids) for n in range(16)]


def test_file_count_scales_with_corpus_size(spark, tmp_path):
    docs = documents(spark, ["one"] * 600)
    layout = TokenFileLayout(end_id=0, documents_per_file=50)
    manifest = write_token_files(
        docs, str(BYTE_LEVEL_TOKENIZER_PATH), str(tmp_path / "out"), layout
    )
    assert [part.documents for part in manifest.collect()] == [50] * 12


def test_random_access_is_zero_copy(spark, tmp_path):
    docs = documents(spark, [generate_prose(1, 20_000)])
    layout = TokenFileLayout(end_id=70_000)
    manifest = write_token_files(
        docs, str(BYTE_LEVEL_TOKENIZER_PATH), str(tmp_path / "out"), layout
    )
    file = TokenFile(str(tmp_path / "out" / manifest.first().file))
    assert file[3][0].dtype == np.uint32
    assert np.shares_memory(file[3][0], file[3][0])
    assert file[3][1].buffers()[1].address == file[3][1].buffers()[1].address


def test_duplicate_and_null_doc_ids_with_word_bpe_tokenizer(spark, tmp_path):
    word_bpe_path = BYTE_LEVEL_TOKENIZER_PATH.with_name("word_bpe_49k.json")
    docs = documents(spark, ["B  c", "A", "A", None], [5, 5, 5, None])
    write_token_files(docs, str(word_bpe_path), str(tmp_path / "out"), SMALL_LAYOUT)
    rows = stored(spark, tmp_path / "out")
    assert [doc_id for doc_id, _, _ in rows] == [None, 5, 5, 5]
    assert [token_ids for _, _, token_ids in rows] == reference_token_ids(
        word_bpe_path, [None, "A", "A", "B  c"]
    )


def test_empty_input_writes_no_token_files_and_existing_output_raises(spark, tmp_path):
    args = (
        documents(spark, []),
        str(BYTE_LEVEL_TOKENIZER_PATH),
        str(tmp_path / "out"),
        SMALL_LAYOUT,
    )
    assert write_token_files(*args).collect() == stored(spark, tmp_path / "out") == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)
