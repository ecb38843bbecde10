"""A caching wrapper around a `tokenizers` tokenizer that encodes each distinct word only once."""

import json
import re
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerloom.llm.batches import build_list_array, lengths_to_offsets
from ledgerloom.llm.piece_memo import TokenCache

_PIECES_PER_CALL = 256

_BYTE_VALUES = np.arange(256)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_ASCII_NON_LETTER = (_BYTE_VALUES < 0x80) & ~_IS_LETTER
# In UTF-8, every non-ASCII whitespace character starts with one of these four bytes.
_STARTS_NON_WHITESPACE = (_BYTE_VALUES > 0x20) & ~np.isin(
    _BYTE_VALUES, [0xC2, 0xE1, 0xE2, 0xE3]
)


class CachingTokenizer:
    """Cached `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    A plain byte-level tokenizer encodes each pre-token independently, so texts are split at
    guaranteed pre-token boundaries and only uncached pieces are passed to the library. Any other
    kind of tokenizer bypasses the cache and encodes whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._memo = TokenCache()
        config = json.loads(tokenizer_json)
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._works_by_piece = _is_plain_byte_level(config)
        vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
        self.size = max(vocabulary.values()) + 1
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(self.size, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in self._added:
            self._token_bytes[vocabulary[token.decode()]] = len(token)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        if self._works_by_piece:
            return self._memo.encode(self._pieces(texts), self._encode_pieces)
        ids = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
            for text in texts
        )
        return pa.array(ids, pa.list_(pa.int32()))

    def _pieces(self, texts: pa.StringArray) -> pa.ListArray:
        buffer, offsets = _concat_texts(texts)
        is_boundary = self._pre_token_ends(buffer, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return build_list_array(
            boundaries.searchsorted(offsets), _split_at_offsets(buffer, boundaries)
        )

    def _encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        """Encode pieces, concatenating them at guaranteed pre-token boundaries to reduce calls.

        The resulting ids are mapped back to their pieces using token byte lengths.
        """
        buffer, offsets = _concat_texts(pieces)
        must_split = ~self._pre_token_ends(buffer, offsets)[offsets]
        must_split[::_PIECES_PER_CALL] = must_split[-1] = True
        encodings = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0]
            for chunk in _split_at_offsets(buffer, offsets[must_split]).to_pylist()
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return build_list_array(
            lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets), ids
        )

    def _pre_token_ends(self, buffer: bytes, offsets: np.ndarray) -> np.ndarray:
        """Mark offsets before a word's leading space or between an ASCII letter and non-letter."""
        data = np.frombuffer(buffer, np.uint8)
        is_boundary = np.zeros(len(buffer) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 0x20) & _STARTS_NON_WHITESPACE[data[1:]]
        # A text's trailing space doesn't start a word: the next byte belongs to another text.
        is_boundary[offsets - 1] = False
        is_boundary[1:-1] |= _IS_LETTER[data[:-1]] & _IS_ASCII_NON_LETTER[data[1:]]
        for token in self._added:
            for match in re.finditer(re.escape(token), buffer):
                is_boundary[max(match.start() - 1, 0) : match.end()] = False
        return is_boundary


def _concat_texts(texts: pa.StringArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and byte offsets of `texts`, which must not contain nulls."""
    joined = pc.binary_join(build_list_array(np.array([0, len(texts)]), texts), "")
    return joined[0].as_buffer().to_pybytes(), lengths_to_offsets(
        pc.binary_length(texts)
    )


def _split_at_offsets(buffer: bytes, offsets: np.ndarray) -> pa.StringArray:
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(buffer)
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer encodes the unmodified input bytes, one pre-token at a time."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
