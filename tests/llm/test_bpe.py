"""Test byte-pair encoding against tiktoken and a reference that merges one pair at a time."""

import base64
import os
import subprocess
import sys
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from ledgerloom.llm import bpe
from ledgerloom.llm.piece_memo import TokenCache
from ledgerloom.llm.queries import load_multilingual_codec
from ledgerloom.llm.rank_queue import NO_RANK, RankQueue
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import to_multiset

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def tiktoken_encoding() -> tiktoken.Encoding:
    vocab_bytes = Path(
        os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"
    ).read_bytes()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocab_bytes.splitlines())
    }
    return tiktoken.Encoding(
        "multilingual",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def reference_bpe_encode(piece: bytes, ranks: dict) -> list[int]:
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[parts[i] + parts[i + 1]], i)
        for i in range(len(parts) - 1)
        if parts[i] + parts[i + 1] in ranks
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@pytest.fixture(scope="module")
def codec(spark):
    return load_multilingual_codec(spark)


def test_rank_queue_pops_buckets_in_order_across_bitmap_words():
    ranks = np.array([299_999, 64, 0, 4096, 63, NO_RANK, 64, 4095, 262_144], np.int32)
    queue, popped = RankQueue(300_000), []
    queue.push(ranks, np.arange(len(ranks)))
    while queue:
        rank, positions = queue.pop()
        popped.append((rank, positions.tolist()))
    assert popped == [
        (r, np.flatnonzero(ranks == r).tolist()) for r in np.unique(ranks)[:-1]
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab ", max_size=40), max_size=4),
)
def test_encode_matches_reference_for_arbitrary_ranks(tokens, texts):
    ranks = BYTE_RANKS | {token.encode(): 256 + i for i, token in enumerate(tokens)}
    actual = bpe.BytePairCodec(ranks, "[ab]+").encode(pa.array(texts, pa.string()))
    assert actual.to_pylist() == [
        [
            token_id
            for piece in text.encode().split()
            for token_id in reference_bpe_encode(piece, ranks)
        ]
        for text in texts
    ]


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, codec):
    long_pre_token = "".join(filter(str.isalpha, generate_prose(1, 8_000)))
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 40_001,
        " " * 5_000,
        long_pre_token,
        generate_prose(2, 50_000),
    ]
    docs = with_clashing_columns(documents(spark, texts), "ids", "decoded")
    encoding = tiktoken_encoding()
    assert sorted(bpe.encode(docs, codec, with_decoded=True).collect()) == [
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


def test_pre_tokenization_matches_tiktoken_for_every_code_point(codec):
    characters = (chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n < 0xE000)
    texts = ["'s ".join(batch) + "'s" for batch in batched(characters, 4096)]
    actual = codec.encode(pa.array(texts)).to_pylist()
    expected = tiktoken_encoding().encode_ordinary_batch(texts)
    assert [i for i, ids in enumerate(actual) if ids != expected[i]] == []


def test_pickled_codec_works_without_package_installed():
    script = (
        "import pickle, sys, pyarrow; sys.modules['ledgerloom'] = None;"
        "print(pickle.load(sys.stdin.buffer).encode(pyarrow.array(['hi'])).to_pylist())"
    )
    pickled_codec = cloudpickle.dumps(bpe.BytePairCodec(BYTE_RANKS))
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled_codec
    )
    assert stdout.strip() == b"[[104, 105]]"


def test_multi_megabyte_pre_token_round_trips(codec):
    texts = pa.array(["ab" * 1_500_000])
    assert codec.decode(codec.encode(texts)) == texts.cast(pa.binary())


def test_encode_handles_duplicate_rows_null_ids_and_empty_input(spark, codec):
    docs = documents(spark, ["x", "x", None], [1, 1, None])
    lengths_df = bpe.encode(docs, codec).selectExpr("doc_id", "size(ids)")
    assert to_multiset(lengths_df) == {(1, 1): 2, (None, 0): 1}
    assert bpe.encode(documents(spark, []), codec).collect() == []


def test_unknown_and_null_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], [0xD0], None, [104, None], [-1], [256]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded = [
        row.decoded for row in bpe.decode(df, bpe.BytePairCodec(BYTE_RANKS)).collect()
    ]
    assert decoded == [b"hi", b"", b"\xd0", None, None, None, None]


def test_full_cache_recomputes_uncached_pieces_and_returns_same_ids():
    cache = TokenCache(capacity_bytes=60)
    cache_misses = []

    def encode_as_lengths(pieces):
        cache_misses.extend(pieces.to_pylist())
        return pa.array(
            [[len(piece)] for piece in pieces.to_pylist()], pa.list_(pa.int32())
        )

    texts = [["a", "a", *("x" * n for n in range(2, 12))], []]
    for _ in range(2):
        assert cache.encode(pa.array(texts), encode_as_lengths).to_pylist() == [
            [1, *range(1, 12)],
            [],
        ]
    assert (cache_misses.count("a"), cache_misses.count("x" * 11)) == (1, 2)
