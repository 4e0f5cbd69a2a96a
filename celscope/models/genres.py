"""Naive Bayes model that suggests a genre from a title's words, themes, studios, type and source.

The model is stored as a table with a row for every observed (token, genre) pair, however rare, because the
numbers of words, studios and genres all grow with the catalogue. Each token also contributes one candidate: the
most likely genre given that token alone. A title's candidates are scored using all its tokens, and the best is chosen.

Common tokens account for most token occurrences and co-occur with nearly every genre. Their weights are broadcast,
up to a size limit, while the short weight lists of rare tokens are joined on token. This split does not affect predictions.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode_outer,
    expr,
    floor,
    lit,
    log,
    log2,
    lower,
    map_from_entries,
    min_by,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from celscope.functions.features import fill_unknown
from celscope.functions.numeric import round_for_comparison
from celscope.models import training
from celscope.operators.pushdown import unnest
from celscope.operators.skew import skew_aware_join
from celscope.schema import KEY
from celscope.sources.publication import Publication
from celscope.sources.workspace import materialize

WEIGHTS, NOMINEES = "weights", "nominees"
COMMON_WEIGHT_BYTES = 32 << 20

# Pseudo-count, in titles, used to smooth each token's genre distribution towards the genre priors.
_PRIOR_TITLES = 40
# Added to every title. Its weights are the genres' log priors.
_BIAS_TOKEN = ""
# Size of a broadcast weight row, excluding its token and genre strings.
_WEIGHT_ROW_BYTES = 64


def train_genre_model(titles: DataFrame, output: str) -> training.TrainingResult:
    """Fit, save and apply the model, and report its holdout hit rate against a most-frequent-genre baseline."""
    store = Publication(titles.sparkSession, output)
    genres = array_distinct("genres_list").alias("genres")
    examples = materialize(
        titles.select(KEY, training.is_holdout().alias("holdout"), genres, _tokens())
    )
    with store.release():
        weights = store.replace(
            WEIGHTS,
            _compute_token_weights(examples.filter("NOT holdout AND size(genres) > 0")),
        )
        top_genre = min_by("genre", struct(-col("support"), "genre")).alias("genre")
        candidates = store.replace(NOMINEES, weights.groupBy("token").agg(top_genre))
        baseline_genre = (
            candidates.filter(col("token") == _BIAS_TOKEN)
            .agg(fill_unknown(F.min("genre")))
            .first()[0]
        )

        evaluated_df = (
            _predict_genres(store, examples)
            .join(examples, KEY)
            .select(
                KEY,
                "holdout",
                (F.size("genres") > 0).alias("has_genres"),
                "suggested_genre",
                array_contains("genres", col("suggested_genre")).alias("hit"),
                array_contains("genres", baseline_genre).alias("baseline_hit"),
            )
        )
        predictions = store.replace(training.PREDICTIONS, evaluated_df)
        metrics_df = predictions.filter("holdout AND has_genres").selectExpr(
            "count(*) AS holdout_titles",
            "avg(int(hit)) AS hit_rate",
            "avg(int(baseline_hit)) AS baseline_hit_rate",
        )
        return training.report_metrics(
            store, predictions.drop("hit", "baseline_hit"), metrics_df.first().asDict()
        )


def suggest_genres(store: Publication, titles: DataFrame) -> DataFrame:
    """Return each title's key and the ``suggested_genre`` predicted by the saved model."""
    return _predict_genres(store, titles.select(KEY, _tokens()))


def _tokens() -> Column:
    sources = {
        "word": regexp_extract_all(
            lower(coalesce("title", lit(""))), lit(r"[\p{L}\p{M}\p{N}]++"), 0
        ),
        "theme": col("themes_list"),
        "studio": col("studios_list"),
        "type": array("type"),
        "source": array("source"),
    }

    def prefix_tokens(kind: str) -> Column:
        return transform(sources[kind], lambda token: concat_ws(" ", lit(kind), token))

    return array_distinct(
        concat(lit([_BIAS_TOKEN]), *map(prefix_tokens, sources))
    ).alias("tokens")


def _compute_token_weights(training_df: DataFrame) -> DataFrame:
    """Compute each (token, genre) pair's smoothed count, ``support``, and ``weight``, its log ratio to an unseen pair's."""
    pairs = unnest(unnest(training_df, "genres", "genre"), "tokens", "token")
    counts = materialize(
        pairs.groupBy("token", "genre").agg(count("*").alias("listed"))
    )
    is_prior = col("token") == _BIAS_TOKEN
    prior = col("prior")
    priors = counts.filter(is_prior).select(
        "genre", (col("listed") / max(training_df.count(), 1)).alias("prior")
    )
    support = col("listed") + _PRIOR_TITLES * prior
    weight = log(when(is_prior, prior).otherwise(support / (_PRIOR_TITLES * prior)))
    return skew_aware_join(
        counts, materialize(priors), ["genre"], "inner", ["token"]
    ).select("token", "genre", support.alias("support"), weight.alias("weight"))


def _select_common_tokens(weights: DataFrame) -> DataFrame:
    """Return the tokens in the highest support buckets whose combined weights fit in ``COMMON_WEIGHT_BYTES``."""
    row_bytes = octet_length("token") + octet_length("genre") + _WEIGHT_ROW_BYTES
    # Use four log-scale buckets per doubling of support, so at most a few hundred rows are collected.
    bucket = floor(4 * log2(F.max("support"))).alias("level")
    token_stats = materialize(
        weights.groupBy("token").agg(bucket, F.sum(row_bytes).alias("bytes"))
    )
    buckets = sorted(
        token_stats.groupBy("level").agg(F.sum("bytes").alias("bytes")).collect(),
        reverse=True,
    )
    cumulative_bytes = accumulate(row.bytes for row in buckets)
    selected_buckets = [
        row.level
        for row, size in zip(buckets, cumulative_bytes)
        if size <= COMMON_WEIGHT_BYTES
    ]
    return token_stats.filter(col("level").isin(selected_buckets)).select("token")


def _predict_genres(store: Publication, examples: DataFrame) -> DataFrame:
    """Predict each title's genre. The token-by-candidate cross product is built only after the final shuffle by key."""
    weights = store.read(WEIGHTS)
    candidates = store.read(NOMINEES)
    common_tokens = broadcast(
        materialize(candidates.join(broadcast(_select_common_tokens(weights)), "token"))
    )
    common_weights = weights.drop("support").join(common_tokens, "token", "left_semi")
    weights_by_genre = map_from_entries(collect_list(struct("genre", "weight"))).alias(
        "by_genre"
    )
    rare_weights = (
        weights.join(common_tokens, "token", "left_anti")
        .groupBy("token")
        .agg(weights_by_genre)
    )
    rare_tokens = materialize(rare_weights.join(candidates, "token"))

    tokens = unnest(examples, "tokens", "token").select(KEY, "token")
    rare_matches = skew_aware_join(
        tokens.join(common_tokens, "token", "left_anti"),
        rare_tokens,
        ["token"],
        "left",
        [KEY],
    ).drop("token")
    title_candidates = tokens.join(common_tokens, "token").unionByName(
        rare_matches, allowMissingColumns=True
    )
    collect_exprs = (
        collect_list("token").alias("tokens"),
        collect_list("by_genre").alias("rare"),
    )
    rare_weight = expr(
        "aggregate(rare, 0D, (total, by_genre) -> total + coalesce(by_genre[genre], 0D))"
    )
    candidate_token_pairs = (
        title_candidates.repartition(KEY)
        .groupBy(KEY)
        .agg(*collect_exprs, collect_set("genre").alias("genres"))
        .select(KEY, "tokens", "rare", explode_outer("genres").alias("genre"))
        .select(KEY, "tokens", "genre", rare_weight.alias("rare_weight"))
        .select(KEY, "genre", "rare_weight", explode_outer("tokens").alias("token"))
    )
    return (
        candidate_token_pairs.join(
            broadcast(common_weights), ["token", "genre"], "left"
        )
        .groupBy(KEY, "genre")
        .agg(
            round_for_comparison(
                F.max("rare_weight") + coalesce(F.sum("weight"), lit(0.0))
            ).alias("weight")
        )
        .groupBy(KEY)
        .agg(
            fill_unknown(min_by("genre", struct(-col("weight"), "genre"))).alias(
                "suggested_genre"
            )
        )
    )
