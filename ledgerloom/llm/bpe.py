"""Byte-level byte-pair encoding (BPE) and decoding from a merge-ranks file, without a shuffle."""

import base64
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from ledgerloom.llm.batches import (
    build_list_array,
    lengths_to_offsets,
    broadcast_with_code,
    configure_arrow_batch_size,
    slice_text_batches,
)
from ledgerloom.llm.columns import text_or_empty
from ledgerloom.llm.piece_memo import TokenCache
from ledgerloom.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer
from ledgerloom.llm.rank_queue import NO_RANK, merge_pairs
from ledgerloom.sources.filesystem import Location


class BytePairCodec:
    """A BPE tokenizer in which a token's id is also its merge rank. It has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"the vocabulary has no token for {len(missing)} single bytes"
            )
        self._pre_tokenizer = PreTokenizer(split_pattern)
        self._wall = max(ranks.values()) + 1
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(map(token_by_rank.get, range(self._wall)), pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = sorted(
            (ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        )
        keys, merge_ranks = zip(*pairs, (np.iinfo(np.int64).max, NO_RANK), strict=True)
        self._pair_keys = np.array(keys, np.int64)
        self._pair_ranks = np.array(merge_ranks, np.int32)
        self._memo = TokenCache()

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as token ids, merging each match of the split pattern independently."""
        return self._memo.encode(self._pre_tokenizer.split(texts), self._merge)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes; null if it is null or contains a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self._wall))
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        joined = pc.binary_join(
            build_list_array(
                lengths_to_offsets(ids.value_lengths().fill_null(0)), tokens
            ),
            b"",
        )
        return pc.if_else(ids.is_valid(), joined, None)

    def _merge(self, pieces: pa.StringArray) -> pa.ListArray:
        """Apply BPE merges to each piece.

        A piece already in the vocabulary maps directly to its id; the others start as single bytes.
        A sentinel id (`_wall`) separates the pieces to prevent merges across their boundaries.
        """
        pieces = pieces.cast(pa.binary())
        vocab_ids = pc.index_in(pieces, self._tokens)
        pieces = pc.if_else(vocab_ids.is_valid(), b"\0", pieces)
        offsets = lengths_to_offsets(pc.binary_length(pieces))
        tokens = self._byte_ids[np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)]
        tokens[offsets[np.flatnonzero(vocab_ids.is_valid())]] = vocab_ids.drop_null()
        merged = merge_pairs(
            np.insert(tokens, offsets, self._wall), self._pair_rank, self._wall
        )
        boundaries = np.flatnonzero(merged == self._wall)
        return build_list_array(
            boundaries - np.arange(len(boundaries)), np.delete(merged, boundaries)
        )

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = self._pair_keys.searchsorted(keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], NO_RANK
        )


def read_codec(
    spark: SparkSession, path: str, split_pattern: str = SPLIT_PATTERN
) -> BytePairCodec:
    """Load a codec from a `.tiktoken` file with one Base64-encoded token and its rank per line."""
    fields = (
        line.split() for line in Location(spark, path).read_bytes().splitlines() if line
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in fields}
    return BytePairCodec(ranks, split_pattern)


def encode(
    docs: DataFrame, codec: BytePairCodec, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each document's full text, returning `doc_id` and the token `ids`.

    `with_decoded` also decodes the ids back to bytes in the same pass, as a `decoded` column.

    Null or empty text yields no ids. Duplicate rows and null `doc_id` values are preserved, and
    other columns are ignored.
    """
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_codec = broadcast_with_code(docs.sparkSession, codec)
    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    schema = StructType([texts.schema[0]]).add("ids", ArrayType(IntegerType()))
    if with_decoded:
        schema.add("decoded", "binary")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ids = broadcast_codec.value.encode(batch["text"])
            decoded = [broadcast_codec.value.decode(ids)] if with_decoded else []
            yield pa.record_batch([batch["doc_id"], ids, *decoded], schema.names)

    return texts.mapInArrow(encode_batches, schema)


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `ids` to bytes and add them as a `decoded` column.

    The bytes may not be valid UTF-8 if a token sequence was split. The result is null where `ids`
    is null, or contains a null or out-of-vocabulary id.
    """
    broadcast_codec = broadcast_with_code(df.sparkSession, codec)

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(ids)

    return df.withColumn("decoded", decode_ids("ids"))
