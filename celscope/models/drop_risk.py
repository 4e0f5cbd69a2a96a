"""Logistic regression model that predicts a title's risk of a high drop rate from its details alone."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp

from celscope.functions.numeric import clip
from celscope.models import linear
from celscope.models.training import PREDICTIONS, TrainingResult, report_metrics
from celscope.schema import KEY
from celscope.sources.publication import Publication
from celscope.sources.workspace import materialize

HIGH_DROP_RATE = 0.1

_LOGISTIC = linear.ModelFamily(
    LogisticRegressionModel,
    margin=lambda: vector_to_array(col("rawPrediction"))[1],
    mean=lambda margin: 1 / (1 + exp(-margin)),
    slope=lambda risk: risk * (1 - risk),
    shrinkage=5.0,
)


def train_drop_risk_model(catalog: DataFrame, output: str) -> TrainingResult:
    """Fit, save and apply the model. The stats columns are used only to derive the ``high_drop`` label."""
    high_drop = (col("drop_rate") >= HIGH_DROP_RATE).alias("high_drop")
    examples = materialize(
        linear.build_examples(catalog, _numeric_features(), high_drop)
    )
    store = Publication(catalog.sparkSession, output)
    with store.release():
        estimator = LogisticRegression(family="binomial", regParam=0.005, tol=1e-4)
        linear.fit_and_save(store, _LOGISTIC, estimator, examples, col("high_drop"))
        predictions = store.replace(
            PREDICTIONS,
            _predict(store, examples).select(KEY, "holdout", "high_drop", "risk"),
        )
        return report_metrics(store, predictions, _evaluate_holdout(predictions))


def predict_drop_risk(store: Publication, titles: DataFrame) -> DataFrame:
    """Predict each title's ``risk`` with a published model. The stats columns are not required."""
    return _predict(store, linear.build_examples(titles, _numeric_features())).select(
        KEY, "risk"
    )


def _numeric_features() -> list[Column]:
    # Centre the score so that the zero imputed for a missing value falls in the typical range.
    return [*linear.numeric_detail_features(), clip("score", 0.0, 10.0) - 6.5]


def _predict(store: Publication, examples: DataFrame) -> DataFrame:
    return linear.apply_saved_model(store, _LOGISTIC, examples, 0.5).withColumnRenamed(
        "estimate", "risk"
    )


def _evaluate_holdout(predictions: DataFrame) -> dict[str, float | None]:
    """Compute holdout metrics: row count, mean predicted risk, observed positive rate and ROC AUC."""
    holdout_df = predictions.filter("holdout AND high_drop IS NOT NULL").selectExpr(
        "risk", "double(high_drop) AS label"
    )
    metric_exprs = (
        "count(*) AS holdout_titles",
        "avg(risk) AS mean_risk",
        "avg(label) AS true_share",
    )
    metrics = holdout_df.selectExpr(*metric_exprs).first()
    has_both_classes = metrics.true_share not in (None, 0, 1)
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(holdout_df)
        if has_both_classes
        else None
    )
    return metrics.asDict() | {"auc": auc}
