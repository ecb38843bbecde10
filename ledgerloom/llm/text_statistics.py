"""Surface-level text features that apply to any whitespace-delimited language."""

import math
import string
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&@^~=+_\\",
    "separators": b"|<>[]{}/",
    "control_bytes": bytes([*range(9), *range(14, 32), 127]),
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [np.isin(range(256), list(members)) for members in _BYTE_CLASSES.values()], float
)

FEATURE_NAMES = (
    "log_bytes",
    "log_words",
    "mean_word_bytes",
    "log_longest_word",
    "distinct_words",
    "commonest_word",
    "stuttered_words",
    "distinct_triples",
    "log_words_per_line",
    "distinct_lines",
    "finished_lines",
    *_BYTE_CLASSES,
)


def extract_features(texts: pa.BinaryArray) -> np.ndarray:
    """Return a feature matrix with one row per UTF-8 text and columns in `FEATURE_NAMES` order.

    Features cover the full text, and most are ratios. Empty text yields all zeros.
    """
    rows = [_compute_text_features(text.as_py()) for text in texts]
    return np.array(rows, np.float32).reshape(-1, len(FEATURE_NAMES))


def _compute_text_features(text: bytes) -> list[float]:
    words = text.split()
    lines = [stripped for line in text.split(b"\n") if (stripped := line.strip())]
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    trigrams = set(zip(words, words[1:], words[2:], strict=False))
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        math.log1p(len(text)),
        math.log1p(len(words)),
        sum(map(len, words)) / n_words,
        math.log1p(max(map(len, word_counts), default=0)),
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        len(trigrams) / max(len(words) - 2, 1),
        math.log1p(len(words) / n_lines),
        len(set(lines)) / n_lines,
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / n_lines,
        *(_BYTE_CLASS_MATRIX @ byte_counts / max(len(text), 1)),
    ]
