"""Language-independent features for distinguishing prose from low-quality text."""

from __future__ import annotations

import math
import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "full_stop": b".?",
    "exclamation": b"!",
    "comma": b",;:",
    "quote_or_bracket": b"\"'()[]{}",
    "separator": b"|/\\-_=",
    "symbol": b"#$%&*+<>@^`~",
    "non_ascii": bytes(range(128, 256)),
}
CLASS_OF_BYTE = np.array(
    [[byte in members for members in BYTE_CLASSES.values()] for byte in range(256)],
    np.int64,
)
SENTENCE_ENDS = (b".", b"?", b'"')
# Function words are short in most languages, and keyword lists have none.
SHORT_WORD_BYTES = 3


def extract_features(text: bytes) -> dict[str, float]:
    """Return the features of a UTF-8 text, keyed by name. All are 0 for empty text."""
    words = text.split()
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    frequencies = Counter(words)
    n_trigrams = max(len(words) - 2, 0)
    per_word = 1 / max(len(words), 1)
    per_line = 1 / max(len(lines), 1)
    class_fractions = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ CLASS_OF_BYTE
        / max(len(text), 1)
    )
    return {
        "log_words": math.log1p(len(words)),
        "mean_word_length": lengths.sum() * per_word,
        "longest_word": lengths.max(initial=0),
        "short_words": np.count_nonzero(lengths <= SHORT_WORD_BYTES) * per_word,
        "distinct_words": len(frequencies) * per_word,
        "commonest_word": max(frequencies.values(), default=0) * per_word,
        "stuttered_words": sum(map(operator.eq, words, words[1:])) * per_word,
        "repeated_triples": (n_trigrams - len(set(zip(words, words[1:], words[2:]))))
        * per_word,
        "words_per_line": len(words) * per_line,
        "repeated_lines": (len(lines) - len(set(lines))) * per_line,
        "finished_lines": sum(line.endswith(SENTENCE_ENDS) for line in lines)
        * per_line,
        **dict(zip(BYTE_CLASSES, class_fractions)),
    }


FEATURE_NAMES = tuple(extract_features(b""))


def feature_matrix(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and columns in ``FEATURE_NAMES`` order."""
    rows = [
        list(extract_features(text.as_py()).values())
        for text in texts.cast(pa.large_binary())
    ]
    return np.array(rows, np.float32).reshape(len(texts), len(FEATURE_NAMES))
