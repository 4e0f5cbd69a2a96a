"""Fit, save and load linear models of titles with per-studio effects.

Types, classes and genres are encoded with feature hashing, so rare values are never dropped. The number of
studios grows with the catalogue, so their effects are stored in a separate table. Each effect is estimated from
the linear model's residuals on that studio's titles, with more shrinkage towards zero for smaller studios.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    expr,
    first,
    lit,
    log1p,
    size,
    sqrt,
)

from celscope.functions.numeric import clip
from celscope.models.training import is_holdout
from celscope.operators.skew import skew_aware_join
from celscope.schema import KEY
from celscope.sources.publication import Publication
from celscope.sources.workspace import cached

MODEL = "model"
MEASURES = "measures"
LABELS = "labels"
STUDIO_EFFECTS = "studio_effects"

_CATEGORICAL_COLUMNS = ("type", "source_class", "binge_category")
_STUDIO_COLUMN = "primary_studio"
_CATEGORY_HASH_BUCKETS = 512


@dataclass(frozen=True)
class ModelFamily:
    """A model type with its linear predictor (``margin``), inverse link (``mean``) and that link's derivative (``slope``).

    ``slope`` takes the mean as input. ``shrinkage`` is the sum of slopes at which a studio's raw effect is halved.
    """

    model: type[Model]
    margin: Callable[[], Column]
    mean: Callable[[Column], Column]
    slope: Callable[[Column], Column]
    shrinkage: float


def numeric_detail_features() -> list[Column]:
    """Return the numeric detail features except score and rank, with heavy tails compressed and outliers clipped."""
    count_cols = (
        "members",
        "scored_by",
        "favorites",
        "episodes",
        "total_watch_time_hours",
    )
    return [
        *(log1p(F.abs(name)) for name in count_cols),
        clip("year_clean", 1900.0, 2100.0) - 2000,
        sqrt(clip("engagement_ratio", 0.0, 1.0)),
        clip("hype_vs_action_ratio", 0.0, 1.0),
        col("top_tier_studio_flag").cast("double"),
    ]


def build_examples(
    titles: DataFrame,
    numeric_features: Sequence[Column],
    *passthrough_cols: Column | str,
) -> DataFrame:
    """Select each title's numeric (``measures``) and categorical (``labels``) features, plus ``passthrough_cols``."""
    prefixed_values = (concat(lit(f"{name}: "), name) for name in _CATEGORICAL_COLUMNS)
    categorical_features = array_distinct(
        concat(array(*prefixed_values), "genres_list")
    )
    feature_cols = (
        array(*numeric_features).alias(MEASURES),
        categorical_features.alias(LABELS),
        _STUDIO_COLUMN,
    )
    return titles.select(
        KEY, is_holdout().alias("holdout"), *passthrough_cols, *feature_cols
    )


def fit_and_save(
    store: Publication,
    family: ModelFamily,
    estimator: Estimator,
    examples: DataFrame,
    target: Column,
) -> float | None:
    """Fit on all non-holdout examples with a non-null target, save the model, and return their mean target.

    If there are no such examples, save no model and return None.
    """
    training_df = examples.withColumn("label", target.cast("double")).filter(
        "NOT holdout AND label IS NOT NULL"
    )
    target_mean, num_numeric_features = training_df.agg(
        avg("label"), first(size(MEASURES))
    ).first()
    store.notes[MODEL] = None if target_mean is None else store.new_part(MODEL)
    if store.notes[MODEL]:
        store.notes[MEASURES] = num_numeric_features
        with cached(
            _with_features(store, training_df).select(
                "features", "label", _STUDIO_COLUMN
            )
        ) as features_df:
            model = estimator.fit(features_df)
            model.save(store.folder.path(store.notes[MODEL]))
            fitted_df = model.transform(features_df).withColumn(
                "mean", family.mean(family.margin())
            )
            effect = F.sum(col("label") - col("mean")) / (
                F.sum(family.slope(col("mean"))) + family.shrinkage
            )
            store.replace(
                STUDIO_EFFECTS,
                fitted_df.groupBy(_STUDIO_COLUMN).agg(effect.alias("effect")),
            )
    return target_mean


def apply_saved_model(
    store: Publication, family: ModelFamily, examples: DataFrame, fallback: float
) -> DataFrame:
    """Add the saved model's ``estimate``, or ``fallback`` if there is no model. Unseen studios get an effect of zero."""
    if not store.notes[MODEL]:
        return examples.withColumn("estimate", lit(fallback))
    model = family.model.load(store.folder.path(store.notes[MODEL]))
    with_effects = skew_aware_join(
        examples, store.read(STUDIO_EFFECTS), [_STUDIO_COLUMN], "left", [KEY]
    ).fillna({"effect": 0.0})
    estimate = family.mean(family.margin() + col("effect"))
    return model.transform(_with_features(store, with_effects)).withColumn(
        "estimate", estimate
    )


def _with_features(store: Publication, examples: DataFrame) -> DataFrame:
    """Add a ``features`` vector of zero-imputed numeric values, missing-value indicators and hashed categoricals."""
    numeric_exprs = (
        f"coalesce(measures[{i}], 0d), double(measures[{i}] IS NULL)"
        for i in range(store.notes[MEASURES])
    )
    stages = [
        VectorSizeHint(
            inputCol="numbers",
            size=2 * store.notes[MEASURES],
            handleInvalid="optimistic",
        ),
        HashingTF(
            numFeatures=_CATEGORY_HASH_BUCKETS,
            binary=True,
            inputCol=LABELS,
            outputCol="flags",
        ),
        VectorAssembler(inputCols=["numbers", "flags"], outputCol="features"),
    ]
    numeric_vector = array_to_vector(expr(f"array({', '.join(numeric_exprs)})"))
    return PipelineModel(stages).transform(
        examples.withColumn("numbers", numeric_vector)
    )
