r"""Vectorised pre-tokenization: split a batch of texts into words for a byte-level tokenizer.

Such tokenizers split on the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Word boundaries depend only on nearby characters, so they can all be found by comparing shifted
arrays. Words are slices of the input byte buffer, which avoids creating a Python string per word.
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

from celscope.llm.text import Ragged

# English contraction suffixes. Each forms a separate word together with its leading apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_NEGATED_CLASS_PATTERNS = {_LETTER: r"\P{L}+", _NUMBER: r"\P{N}+", _BLANK: r"\S+"}


def split_words(
    texts: pa.Array, special_tokens: Collection[str] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and each text's offsets into it. A null text yields no words.

    Each of the ``special_tokens`` is kept as a single word, and the text on either side of it is split independently.
    """
    text_bytes = Ragged.unpack(texts, np.uint8)
    joined_text = text_bytes.values.tobytes().decode()
    char_byte_offsets = np.flatnonzero(
        np.append((text_bytes.values & 0xC0) != 0x80, True)
    )
    text_boundaries = np.searchsorted(char_byte_offsets, text_bytes.offsets)
    special_spans = _find_special_token_spans(
        joined_text, text_boundaries, special_tokens
    )

    is_boundary = np.zeros(len(char_byte_offsets), bool)
    is_boundary[text_boundaries] = is_boundary[special_spans.ravel()] = True
    is_start = _word_start_mask(
        np.frombuffer(joined_text.encode("utf-32-le"), "<u4"), is_boundary
    )
    for start, end in special_spans:
        is_start[start + 1 : end] = False
    words = Ragged(text_bytes.values, char_byte_offsets[is_start])
    return words.pack(), np.searchsorted(words.offsets, text_bytes.offsets)


def _find_special_token_spans(
    joined_text: str, text_boundaries: np.ndarray, special_tokens: Collection[str]
) -> np.ndarray:
    """Return the (start, end) span of each special token within a single text, preferring the longest match."""
    pattern = re.compile(
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or "(?!)"
    )
    spans = [
        match.span()
        for bounds in pairwise(text_boundaries.tolist())
        for match in pattern.finditer(joined_text, *bounds)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _word_start_mask(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of word starts, plus an end sentinel. Words and lookaheads never cross a boundary."""
    char_classes = _classify_code_points(code_points)
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word, and attach it to that word if it is a plain space.
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _BLANK)
        & (char_classes[1:] != _BLANK)
        & ~is_boundary[1:-1]
    )
    is_start[last_whitespace] = True
    is_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return each code point's character class. Uses the ``tokenizers`` regex engine, as engines differ on new Unicode letters."""
    counts = np.bincount(code_points)
    alphabet = "".join(map(chr, np.flatnonzero(counts)))
    class_lookup = np.full(len(counts), _OTHER, np.uint8)
    for char_class, negated_pattern in _NEGATED_CLASS_PATTERNS.items():
        class_lookup[
            list(map(ord, Replace(Regex(negated_pattern), "").normalize_str(alphabet)))
        ] = char_class
    return class_lookup[code_points]
