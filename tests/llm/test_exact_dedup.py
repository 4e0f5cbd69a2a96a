from dataclasses import replace
from hashlib import sha256

from pyspark.sql.functions import length

from celscope.llm import queries
from celscope.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import make_corpus_df, run_corpus_sql
from tests.support import assert_same_rows, collect_sorted_rows

LONG_TEXT = "long " * 400_000
ROWS = [
    (1, "ab"),
    (2, "a\v\fb"),
    (3, "a\r\nb"),
    (None, "a  b"),
    (4, "a\N{NO-BREAK SPACE}b"),
    (5, None),
    (6, ""),
    (7, "\t"),
    (8, "twice"),
    (8, "twice"),
    (9, LONG_TEXT + "x"),
    (10, LONG_TEXT + "y"),
    (11, LONG_TEXT + "x"),
]


def test_groups_edge_case_rows_despite_hash_collisions(spark, either_path):
    rule = queries.DEDUP_RULE
    if either_path == "large":
        rule = replace(rule, content_hash=lambda content: length(content) % 1)
    result = find_exact_duplicates(make_corpus_df(spark, ROWS), rule).toArrow()
    assert collect_sorted_rows(result, "doc_id", "keep_id", "group_size", "kept") == [
        (None, 2, 4, False),
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (4, 4, 1, True),
        (5, 7, 3, False),
        (6, 7, 3, False),
        (7, 7, 3, True),
        (8, 8, 2, True),
        (8, 8, 2, True),
        (9, 9, 2, True),
        (10, 10, 1, True),
        (11, 9, 2, False),
    ]
    digests = dict(collect_sorted_rows(result, "doc_id", "text_sha256"))
    assert (digests[3], digests[5]) == (
        sha256(b"ab").hexdigest(),
        sha256(b"").hexdigest(),
    )
    expected_rows = {row for row in ROWS if row[0] in (2, 4, 7, 8, 9, 10)}
    assert_same_rows(
        drop_exact_duplicates(make_corpus_df(spark, ROWS), rule),
        make_corpus_df(spark, expected_rows),
    )


def test_default_rule_compares_bytes_and_keeps_smallest_id(spark):
    docs = make_corpus_df(spark, [(3, "a b"), (2, "a b"), (1, "ab"), (None, "ab")])
    assert collect_sorted_rows(drop_exact_duplicates(docs), "doc_id") == [(1,), (2,)]


def test_empty_table(spark):
    assert collect_sorted_rows(find_exact_duplicates(make_corpus_df(spark, []))) == []


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_same_rows(
        queries.copy_groups(spark, str(data_dir)),
        run_corpus_sql(data_dir, "copy_groups"),
    )
