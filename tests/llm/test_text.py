import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from celscope.llm import text

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("abAB é\t\n\x0b\x1c\0,“—", max_size=30), max_size=6
)


def assert_hashes_match_items(hashes: text.Ragged, rows: list[list]) -> None:
    """Assert that each item has one hash, and that hashes are equal if and only if their items are."""
    items = [item for row in rows for item in row]
    assert hashes.sizes.tolist() == list(map(len, rows))
    assert (
        len(set(zip(items, hashes.values)))
        == len(set(items))
        == len(set(hashes.values))
    )


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_shingles_are_hashed_one_to_one(texts, n):
    words = [(doc or "").encode().lower().split() for doc in texts]
    shingles = [
        [tuple(row[i : i + n]) for i in range(max(len(row) - n + 1, bool(row)))]
        for row in words
    ]
    hashes = text.ngrams(
        text.tokenize_on_whitespace(pa.array(["cut off", *texts])[1:]),
        n,
        whole_if_short=True,
    )
    assert_hashes_match_items(hashes, shingles)
    assert [row.tolist() for row in hashes.distinct()] == [
        sorted(set(row.tolist())) for row in hashes
    ]


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_punctuation_is_tokenized_separately(texts):
    tokens = [re.findall("[abé]+|[\x1c\0,“—]+", (doc or "").lower()) for doc in texts]
    assert_hashes_match_items(
        text.tokenize_with_punctuation(pa.array(texts, pa.string())), tokens
    )


def test_long_word_hash_depends_on_every_byte():
    words = [
        "a" * pos + "b" + "a" * (100_000 - pos) for pos in (0, 7, 8, 50_000, 100_000)
    ]
    assert len(np.unique(text.tokenize_on_whitespace(pa.array(words)).values)) == len(
        words
    )


def test_chunks_cover_every_row_once_with_bounded_size():
    texts = pa.array(["x" * 300_000] * 9 + [None, "y" * 3_000_000, "", "z"])
    chunks = [texts[chunk_slice] for chunk_slice in text.chunk_slices(texts)]
    assert pa.concat_arrays(chunks) == texts
    assert max(map(len, chunks)) <= 4
