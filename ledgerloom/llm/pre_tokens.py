"""Pre-tokenization: split text into the pre-tokens that BPE encodes independently."""

import sys
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers

from ledgerloom.llm.batches import build_list_array, lengths_to_offsets

# Pre-tokenization pattern used by the public GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LETTERS_AND_NUMBERS = r"[\p{L}\p{N}]+"
_NONCHARACTER = chr(0xFFFF)


def _build_unsupported_char_class() -> str:
    """Build a character class of letters and numbers supported by `regex` but not `tokenizers`."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alphanumerics = "".join(regex.findall(_LETTERS_AND_NUMBERS, all_chars))
    unsupported = normalizers.Replace(Regex(_LETTERS_AND_NUMBERS), "").normalize_str(
        alphanumerics
    )
    runs = groupby(enumerate(unsupported), lambda entry: ord(entry[1]) - entry[0])
    ranges = ([character for _, character in run] for _, run in runs)
    return f"[{_NONCHARACTER}{''.join(f'{run[0]}-{run[-1]}' for run in ranges)}]"


_UNSUPPORTED_CHARS_RE = regex.compile(_build_unsupported_char_class())


class PreTokenizer:
    """Regex pre-tokenizer that matches the behaviour of the native tokenizer libraries.

    `regex` adopts new Unicode versions earlier than those libraries. Letters and numbers that only
    `regex` recognizes are masked as unassigned characters, so the same text gets the same ids.
    """

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)

    def split(self, texts: pa.StringArray) -> pa.ListArray:
        """Split each text into pre-tokens. `texts` must not contain nulls."""
        needs_mask = pc.match_substring_regex(
            texts, _UNSUPPORTED_CHARS_RE.pattern
        ).to_pylist()
        pre_tokens = [
            pa.array(
                (self._masked if mask else self._pattern.findall)(text.as_py()),
                pa.string(),
            )
            for text, mask in zip(texts, needs_mask, strict=True)
        ]
        flattened = pa.chunked_array(pre_tokens, pa.string()).combine_chunks()
        return build_list_array(
            lengths_to_offsets(list(map(len, pre_tokens))), flattened
        )

    def _masked(self, text: str) -> list[str]:
        matches = self._pattern.finditer(_UNSUPPORTED_CHARS_RE.sub(_NONCHARACTER, text))
        return [text[match.start() : match.end()] for match in matches]
