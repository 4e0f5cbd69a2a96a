import sys
from itertools import pairwise, product

import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from celscope.llm.word_split import split_words


def split_into_words(texts, special_tokens=()):
    words, offsets = split_words(
        pa.array(["skipped", *texts], pa.string())[1:], special_tokens
    )
    decoded_words = words.cast(pa.string()).to_pylist()
    return [decoded_words[start:end] for start, end in pairwise(offsets)]


def split_with_reference_tokenizer(texts):
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    return [
        [text[start:end] for _, (start, end) in pre_tokenizer.pre_tokenize_str(text)]
        for text in texts
    ]


def test_short_text_splits_match_reference_tokenizer():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("' \nslre7.", repeat=length)
    ]
    assert split_into_words(texts) == split_with_reference_tokenizer(texts)


def test_unicode_character_classes_match_reference_tokenizer():
    alphabet = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    texts = [alphabet[start : start + 1001] for start in range(0, len(alphabet), 1000)]
    assert split_into_words(texts) == split_with_reference_tokenizer(texts)


def test_special_tokens_act_as_text_boundaries_and_never_span_rows():
    texts = ["a  <s>'s<s>><s>", "<s", "> '", "ll"]
    assert split_into_words(texts, ["<s>", "<s>>"]) == [
        ["a", "  ", "<s>", "'s", "<s>>", "<s>"],
        ["<", "s"],
        [">", " '"],
        ["ll"],
    ]


def test_null_and_empty_texts_have_no_words():
    assert split_into_words([None, "", "a", None]) == [[], [], ["a"], []]
    assert split_into_words([None]) == [[]]
    assert split_into_words([]) == []
