import os
import random
import string
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from celscope.errors import InputError
from celscope.llm import bpe, queries
from celscope.llm.tables import read_corpus
from tests.llm.support import make_corpus_df
from tests.support import generate_random_texts, collect_sorted_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TEXT_FRAGMENTS = [
    *"ael0.-=' \n\t\r\x1c\x85\xa0\0é日😀\N{COMBINING ACUTE ACCENT}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}\ufeff",
    *("'s", "'ll", " the", "ing", "<|endoftext|>", "<|"),
    # Recently added Unicode letters that only some regex engines recognize.
    *"\u0558\u1c89\U000323b0",
]


@pytest.fixture(scope="module")
def ours():
    return bpe.ByteBpe.from_file()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(TOKENIZER_DIR / bpe.DEFAULT_TOKENIZER))


def test_encode_matches_tokenizers_library(ours, library):
    long_word = "".join(random.Random(1).choices(string.ascii_lowercase, k=10_000))
    texts = [
        "",
        "a" * 100_001,
        " " * 1001 + "x",
        "=" * 777,
        long_word,
        *generate_random_texts(5000, TEXT_FRAGMENTS, longest=12),
    ]
    ids = ours.encode(pa.array(texts))
    assert [row.tolist() for row in ids] == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert ours.decode(ids).to_pylist() == texts


def test_encode_long_repetitive_words_matches_tokenizers_library(ours, library):
    rng = random.Random(2)
    alphabets = (
        ["a", "l", "o", "ab", "the", "in"],
        ["-", "=", "*", "_", "."],
        ["0", "1", "20"],
        ["ÃÂ", "é", "日"],
    )
    texts = [
        "".join(
            rng.choice(alphabet) * rng.choice([1, 2, 3, rng.randrange(700)])
            for _ in range(40)
        )
        for alphabet in alphabets * 25
    ]
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [row.tolist() for row in ours.encode(pa.array(texts))] == expected


def test_very_long_word_needs_few_merge_rounds(ours, library, monkeypatch):
    calls, original_due = [], bpe.ByteBpe._due
    monkeypatch.setattr(
        bpe.ByteBpe, "_due", lambda *args: calls.append(None) or original_due(*args)
    )
    word = "".join(random.Random(3).choices(string.ascii_lowercase, k=100_000))
    assert (
        ours.encode(pa.array([word]))[0].tolist()
        == library.encode(word, add_special_tokens=False).ids
    )
    assert len(calls) < 400


def test_decode_arbitrary_ids_matches_tokenizers_library(spark, ours, library):
    rng = random.Random(1)
    id_lists = [
        [
            rng.choice([rng.randrange(300), rng.randrange(51_000), 50_256])
            for _ in range(8)
        ]
        for _ in range(500)
    ]
    token_ids = pa.array([*id_lists, None, [None, -1]], pa.list_(pa.int32()))
    df = spark.createDataFrame(
        pa.table({"place": range(len(token_ids)), "token_ids": token_ids})
    ).coalesce(2)
    expected = [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "",
    ]
    assert collect_sorted_rows(bpe.decode_tokens(df, ours), "place", "decoded") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, ours, packed):
    docs = make_corpus_df(
        spark,
        [
            (1, None),
            (2, ""),
            (None, "é\0"),
            (3, "twice"),
            (3, "twice"),
            (4, "so long " * 200_000),
        ],
    )
    encoded_df = bpe.encode_texts(docs, ours, packed)
    rows = collect_sorted_rows(
        bpe.decode_tokens(encoded_df, ours), "doc_id", "n_tokens", "text", "decoded"
    )
    assert [row[:2] for row in rows] == [
        (None, 2),
        (1, 0),
        (2, 0),
        (3, 2),
        (3, 2),
        (4, 400_001),
    ]
    assert all(decoded == (text or "") for *_, text, decoded in rows)
    assert collect_sorted_rows(bpe.encode_texts(docs.limit(0), ours, packed)) == []


def test_batch_with_only_null_and_empty_texts(ours):
    assert ours.decode(ours.encode(pa.array([None, ""]))).to_pylist() == ["", ""]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(InputError):
        bpe.ByteBpe.from_file(str(TOKENIZER_DIR / "word_bpe_49k.json"))


def test_token_digests_query(spark, data_root, library):
    data_dir = str(data_root / "sf0.001")
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_corpus(spark, data_dir), "doc_id", "text"
    ):
        ids = np.array(library.encode(text, add_special_tokens=False).ids, "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert collect_sorted_rows(queries.token_digests(spark, data_dir)) == expected
