"""Resample a corpus to target domain weights, using soft domain assignments. No Python runs on the executors.

A naive Bayes classifier, trained on a table of labelled documents, gives every document a posterior
over the domains. A document of ``n`` tokens sampled at rate ``r`` contributes an expected
``r * n * posterior`` tokens to each domain. Projected gradient descent finds non-negative rates that fit
those totals to the targets by least squares. Each step is one aggregation over a narrow table that
collects only a sum per domain, so no source or domain is ever shuffled into a single task.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode_outer,
    shiftrightunsigned,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from celscope.errors import ConvergenceError, InputError
from celscope.llm.tables import MAX_EXAMPLES, join_key_table, sample_labelled_docs
from celscope.operators.pushdown import add_pushdown_barrier
from celscope.sources.workspace import materialize

WORD_BUCKETS = 1 << 16
# Words are far from independent, so a text's log-likelihood is scaled to count as at most this many words.
EVIDENCE_WORDS = 4
TOLERANCE = 1e-4

_SMOOTHING = 0.01
_STEPS_PER_TABLE = 12
_MAX_STEPS = 2000


def compute_domain_posteriors(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return ``n_rows``, ``n_tokens`` and the ``posterior`` over ``domains`` for each ``doc_id`` and ``text_hash``.

    ``labels`` maps ``doc_id`` to ``domain``, and at most ``max_examples`` labelled documents train the
    classifier. A document is a distinct id and text, either of which may be null. Tokens are split on
    whitespace. A domain without examples has a posterior of 0, and a text without tokens gets a
    uniform posterior over the remaining domains.
    """
    domain_labels = labels.filter(col("domain").isin(*domains)).select(
        "doc_id", "domain"
    )
    likelihoods, trained_domains = _fit_word_likelihoods(
        sample_labelled_docs(docs, domain_labels, max_examples), domains
    )
    hashed = docs.select("doc_id", _text_hash(), "text")
    words = hashed.select(
        "doc_id", "text_hash", posexplode_outer(_tokenize()).alias("place", "word")
    )
    doc_scores = (
        words.join(
            broadcast(likelihoods), _word_bucket("word") == col("bucket"), "left"
        )
        .groupBy("doc_id", "text_hash")
        .agg(
            count_if(coalesce("place", lit(0)) == 0).alias("n_rows"),
            count_if(col("word") != "").alias("words"),
            *(
                F.sum(coalesce(f"d{k}", lit(0.0))).alias(f"d{k}")
                for k in trained_domains
            ),
        )
        .withColumn("n_tokens", expr("words div n_rows"))
    )
    inverse_temperature = least("n_tokens", lit(EVIDENCE_WORDS)) / greatest(
        "words", lit(1)
    )
    odds = [
        exp(inverse_temperature * col(f"d{k}")) if k in trained_domains else lit(0.0)
        for k in range(len(domains))
    ]
    posterior = array(
        *(
            coalesce(try_divide(domain_odds, sum(odds)), lit(0.0))
            for domain_odds in odds
        )
    )
    return doc_scores.select(
        "doc_id", "text_hash", "n_rows", "n_tokens", posterior.alias("posterior")
    )


def fit_sampling_rates(
    posteriors: DataFrame,
    weights: Sequence[float],
    budget: float = 1.0,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add a sampling ``rate`` per document, so that domains get their ``weights`` of ``budget`` times the total tokens.

    The solution may not be unique. Gradient descent, with Nesterov momentum, starts from uniform rates to
    converge near them. Normalising each domain's error by its original token count makes 1 a safe step size.
    Iteration stops when the projected gradient is near zero, so infeasible targets are met as closely as possible.
    The weight of a domain without tokens is redistributed to the others.
    """
    columns = posteriors.columns
    domains = range(len(weights))
    state = materialize(posteriors)
    tokens = col("n_rows") * col("n_tokens")

    def collect_totals(
        df: DataFrame, rate: Column, extra_metric: Column
    ) -> list[float]:
        sums = df.agg(
            *(F.sum(tokens * rate * col("posterior")[k]) for k in domains),
            F.sum(tokens * extra_metric),
        )
        return [value or 0.0 for value in sums.first()]

    *domain_tokens, total_tokens = collect_totals(state, lit(1), lit(1))
    nonempty_domains = [k for k in domains if domain_tokens[k] > 0]
    state = state.withColumns(dict.fromkeys(["rate", "ahead"], lit(float(budget))))
    if not (total_weight := sum(weights[k] for k in nonempty_domains)):
        return state.drop("ahead")

    target_tokens = [
        budget * total_tokens * weight / total_weight for weight in weights
    ]
    expected_tokens = [budget * count for count in domain_tokens]
    for step in range(1, _MAX_STEPS + 1):
        gradient = sum(
            col("posterior")[k]
            * ((expected_tokens[k] - target_tokens[k]) / domain_tokens[k])
            for k in nonempty_domains
        )
        updated = state.withColumn("next", greatest(col("ahead") - gradient, lit(0.0)))
        lookahead = col("next") + (step - 1) / (step + 2) * (col("next") - col("rate"))
        state = updated.withColumns(
            {
                "rate": col("next"),
                "ahead": lookahead,
                "move": col("next") - col("ahead"),
            }
        )
        if step % _STEPS_PER_TABLE == 0:
            state = materialize(state)
        *expected_tokens, squared_update_norm = collect_totals(
            state, col("ahead"), col("move") ** 2
        )
        if math.sqrt(squared_update_norm / total_tokens) <= tolerance * budget:
            # Predicate pushdown would inline each step's expressions into the next several times, blowing up the plan.
            return add_pushdown_barrier(state.select(*columns, "rate"))
    raise ConvergenceError(f"the rates did not settle in {_MAX_STEPS} steps")


def compute_mixing_rates(
    docs: DataFrame,
    labels: DataFrame,
    targets: Mapping[str, float],
    budget: float = 1.0,
    seed: int = 0,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return the domain posteriors, in the order of ``targets``, with each document's ``rate`` and ``copies``.

    ``copies`` is the rate stochastically rounded by a seeded hash of the document, so it is unbiased and
    deterministic across task retries. Duplicate rows all count towards the totals and share one result.
    Documents without tokens are sampled like any other. With no training examples, every rate is ``budget``.
    """
    if budget <= 0 or min(targets.values(), default=0) < 0 or not any(targets.values()):
        raise InputError(
            "mixing needs a positive budget and non-negative target weights that are not all 0"
        )
    rates = fit_sampling_rates(
        compute_domain_posteriors(docs, labels, list(targets), max_examples),
        list(targets.values()),
        budget,
    )
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text_hash"), 11) / 2.0**53
    )
    return rates.withColumn("copies", floor(col("rate") + uniform_draw))


def resample(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its ``copies`` from ``compute_mixing_rates``. Columns are unchanged."""
    join_key = struct("doc_id", "text_hash").alias("document")
    copy_overrides = materialize(rates.filter("copies <> 1").select(join_key, "copies"))
    keyed = docs.select(struct("*").alias("row"), "doc_id", _text_hash()).select(
        "row", join_key
    )
    joined = join_key_table(keyed, copy_overrides, ["document"], "left")
    return joined.select(
        "row", expr("explode(array_repeat(0, int(coalesce(copies, 1))))")
    ).select("row.*")


def _fit_word_likelihoods(
    examples: DataFrame, domains: Sequence[str]
) -> tuple[DataFrame, list[int]]:
    """Return up to ``WORD_BUCKETS`` rows of log-likelihood ratios ``d<k>``, and the domains ``k`` that have examples."""
    indexed = examples.withColumn(
        "k", array_position(lit(list(domains)), col("domain"))
    )
    words = indexed.select("k", explode(_tokenize()).alias("word"))
    counts = materialize(
        words.groupBy(_word_bucket("word").alias("bucket"))
        .agg(*(count_if(col("k") == k + 1).alias(f"d{k}") for k in range(len(domains))))
        .filter("bucket IS NOT NULL")
    )
    totals = counts.drop("bucket").groupBy().sum().first()
    frequencies = {k: col(f"d{k}") / total for k, total in enumerate(totals) if total}
    log_ratios = (
        log(
            (1 - _SMOOTHING) * frequency * len(frequencies) / sum(frequencies.values())
            + _SMOOTHING
        ).alias(f"d{k}")
        for k, frequency in frequencies.items()
    )
    return counts.select("bucket", *log_ratios), list(frequencies)


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _tokenize() -> Column:
    return split("text", r"\s+")


def _word_bucket(word_col: str) -> Column:
    return when(col(word_col) != "", pmod(F.hash(word_col), lit(WORD_BUCKETS)))
