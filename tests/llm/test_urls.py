import random

import pytest

from celscope.errors import InputError
from celscope.llm import queries
from celscope.llm.urls import apply_url_rules
from tests.llm.support import CONFLICTING_COLUMNS, make_corpus_df, run_corpus_sql
from tests.support import assert_same_rows, make_df, collect_sorted_rows

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def test_handles_edge_case_urls(spark):
    long_path = "/x" * 200_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://É.EXAMPLE.net/en/A?b#c": (
            "É.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://a.org?to=http://b.net/": ("a.org", "", None, "allow"),
        f"://net{long_path}": ("net", long_path, "net/", "block"),
    }
    pages_df = make_corpus_df(spark, [(None, url) for url in cases] * 2, PAGES)
    result_df = apply_url_rules(
        pages_df.withColumn("HOST", pages_df.url),
        make_df(spark, RULES, queries.URL_RULES),
    )
    assert result_df.columns == [
        "page_id",
        "url",
        *CONFLICTING_COLUMNS,
        "host",
        "path",
        "rule",
        "verdict",
    ]
    rows = collect_sorted_rows(result_df, "url", "host", "path", "rule", "verdict")
    assert len(rows) == 2 * len(cases)
    assert set(rows) == {(url, *expected) for url, expected in cases.items()}


def test_matches_brute_force_despite_hash_prefix_collisions(spark, as_if_large):
    rng = random.Random(1)

    def generate_host_and_path(num_labels, path_length):
        return ".".join(
            rng.choices(["a", "b", "ab", "c"], k=num_labels)
        ), "/" + "".join(rng.choices("xy/", k=path_length))

    rules = [
        (
            *generate_host_and_path(rng.randint(2, 3), rng.randint(1, 3)),
            rng.choice(["allow", "block"]),
        )
        for _ in range(300)
    ]
    url_parts = [
        generate_host_and_path(rng.randint(1, 4), rng.randint(0, 5)) for _ in range(400)
    ] + [rules[0][:2]] * 200
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(suffix + prefix), rule_verdict, len(suffix), suffix + prefix)
            for suffix, prefix, rule_verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "block", 0, None))
        expected.append((page_id, rule, verdict))
    pages_df = make_corpus_df(
        spark, enumerate(f"https://{host}{path}" for host, path in url_parts), PAGES
    )
    rules_df = make_df(
        spark, RULES, [*rules, *rules, (None, "/", "allow"), ("a", "/", None)]
    )
    assert (
        collect_sorted_rows(
            apply_url_rules(pages_df, rules_df, "block", prefix_bytes=1),
            "page_id",
            "rule",
            "verdict",
        )
        == expected
    )


def test_handles_empty_tables_and_rejects_invalid_rules(spark):
    pages_df = make_corpus_df(spark, [(1, "http://a.net/")], PAGES)
    assert collect_sorted_rows(
        apply_url_rules(pages_df, make_df(spark, RULES, [])), "rule", "verdict"
    ) == [(None, "allow")]
    assert (
        collect_sorted_rows(
            apply_url_rules(pages_df.limit(0), make_df(spark, RULES, queries.URL_RULES))
        )
        == []
    )
    with pytest.raises(InputError, match="a.net/"):
        apply_url_rules(pages_df, make_df(spark, RULES, [("a.net", "/", "maybe")]))


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_same_rows(
        queries.url_verdicts(spark, str(data_dir)),
        run_corpus_sql(data_dir, "url_verdicts"),
    )
