"""Queries that run each operator on the full tables of a data directory, using production settings."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit, stack

from celscope.llm import (
    bpe,
    cross_entropy,
    exact_dedup,
    importance,
    jaccard,
    mixing,
    neighbours,
    personal_data,
    toxicity,
    urls,
)
from celscope.llm.span_labelers import BASE_KINDS
from celscope.llm.tables import read_corpus, with_membership_flag

DEDUP_RULE = exact_dedup.DedupRule(ignore_white_space=True, prefer_longest=True)
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
TOKEN_BUDGET = 0.8
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def get_reference_sql(query_name: str) -> str:
    """Return the DuckDB SQL that the tests use to cross-check ``copy_groups`` or ``url_verdicts``."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def train_toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.ToxicityChain:
    """Train the toxicity classifier chain on the labelled documents in ``data_dir``."""
    return toxicity.train_chain(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )


def compute_language_rates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Compute the sampling rates that rebalance ``docs`` to ``LANGUAGE_WEIGHTS``.

    Language tags are trusted only for documents labelled as good; the classifier predicts the rest.
    """
    trusted_df = read_corpus(spark, data_dir).join(
        _read_good_doc_ids(spark, data_dir), "doc_id", "left_semi"
    )
    return mixing.compute_mixing_rates(
        docs,
        trusted_df.selectExpr("doc_id", "lang AS domain"),
        LANGUAGE_WEIGHTS,
        TOKEN_BUDGET,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability for each toxicity category, and whether it is rejected."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return toxicity.score_toxicity(docs, train_toxicity_chain(spark, data_dir)).drop(
        "text"
    )


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, language posteriors, sampling rate and number of copies in the mixture."""
    rates_df = compute_language_rates(spark, read_corpus(spark, data_dir), data_dir)
    posterior_cols = (
        col("posterior")[i].alias(f"p_{lang}")
        for i, lang in enumerate(LANGUAGE_WEIGHTS)
    )
    return rates_df.select("doc_id", "n_tokens", *posterior_cols, "rate", "copies")


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 3-word shingle count and its near-duplicate group at a Jaccard threshold of 0.9."""
    return jaccard.find_similar_groups(
        read_corpus(spark, data_dir), similarity=0.9, words=3
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule from ``URL_RULES`` and verdict, which defaults to allow."""
    rules_df = spark.range(1).select(
        stack(
            lit(len(URL_RULES)), *(lit(field) for rule in URL_RULES for field in rule)
        )
    )
    pages_df = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return urls.apply_url_rules(
        pages_df, rules_df.toDF("host", "path", "verdict")
    ).drop("url")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, the base spans' SHA-256, and all spans as ``kind:start:end``."""
    docs = read_corpus(spark, data_dir)
    spans_df = personal_data.find_personal_data(
        docs, personal_data.train_span_model(docs)
    )

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    base_expr = "filter(spans, span -> span.base)"
    count_exprs = (
        f"bigint(size(filter({base_expr}, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in BASE_KINDS
    )
    digest_expr = f"sha2({format_spans_sql(base_expr)}, 256) AS base_sha256"
    return spans_df.selectExpr(
        "doc_id", *count_exprs, digest_expr, f"{format_spans_sql('spans')} AS spans"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product, excluding itself, of each vector whose id is divisible by 20."""
    vectors_df = read_corpus(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0"), k=20
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded_df = bpe.encode_texts(
        read_corpus(spark, data_dir),
        bpe.ByteBpe.from_file(),
        packed=True,
        round_trip=True,
    )
    return encoded_df.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to those labelled as good, and whether it is sampled.

    The sampling fraction is the fraction of labelled documents that are good, or 1.0 if there are no labels.
    """
    docs = read_corpus(spark, data_dir)
    log_ratios = importance.fit_log_ratios(
        _read_docs_with_quality_flag(spark, data_dir), "good"
    )
    sample_fraction = (
        read_corpus(spark, data_dir, "labels")
        .agg(coalesce(avg("quality"), lit(1.0)))
        .first()[0]
    )
    return importance.resample(
        docs, log_ratios, k=round(sample_fraction * docs.count())
    )


def copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace and keeping the longest text per group."""
    return exact_dedup.find_exact_duplicates(read_corpus(spark, data_dir), DEDUP_RULE)


def entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cross-entropy under a model of good documents minus that under a full-corpus model."""
    return cross_entropy.cross_entropy_difference(
        _read_docs_with_quality_flag(spark, data_dir), "good"
    )


def _read_docs_with_quality_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return with_membership_flag(docs, _read_good_doc_ids(spark, data_dir), "good")


def _read_good_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
