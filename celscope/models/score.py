"""Ridge regression model that predicts a title's score from its catalogue details and audience stats."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt

from celscope.functions.numeric import clip
from celscope.models import linear
from celscope.models.training import PREDICTIONS, TrainingResult, report_metrics
from celscope.schema import KEY
from celscope.sources.publication import Publication
from celscope.sources.workspace import materialize

_LOWEST, _HIGHEST = 0.0, 10.0
_RIDGE = linear.ModelFamily(
    LinearRegressionModel,
    margin=lambda: col("prediction"),
    mean=lambda margin: clip(margin, _LOWEST, _HIGHEST),
    slope=lambda _: lit(1.0),
    shrinkage=10.0,
)


def train_score_model(catalog: DataFrame, output: str) -> TrainingResult:
    """Fit, save and apply the model, and report its holdout RMSE against a training-mean baseline."""
    examples = materialize(_build_examples(catalog))
    store = Publication(catalog.sparkSession, output)
    with store.release():
        # The normal equation solver needs only one pass over the data.
        estimator = LinearRegression(solver="normal", regParam=0.005)
        mean_score = linear.fit_and_save(
            store, _RIDGE, estimator, examples, clip("score", _LOWEST, _HIGHEST)
        )
        predictions = store.replace(PREDICTIONS, _predict(store, examples))
        metrics_df = predictions.filter("holdout").agg(
            count("score").alias("holdout_titles"),
            _rmse(col("predicted_score")).alias("rmse"),
            _rmse(lit(mean_score)).alias("baseline_rmse"),
        )
        return report_metrics(store, predictions, metrics_df.first().asDict())


def predict_scores(store: Publication, catalog: DataFrame) -> DataFrame:
    """Return each title's actual score and the score predicted by a published model."""
    return _predict(store, _build_examples(catalog))


def _build_examples(catalog: DataFrame) -> DataFrame:
    retention_features = (
        clip(name, 0.0, 1.0)
        for name in ("completion_ratio", "backlog_ratio", "drop_rate")
    )
    return linear.build_examples(
        catalog, [*linear.numeric_detail_features(), *retention_features], "score"
    )


def _predict(store: Publication, examples: DataFrame) -> DataFrame:
    predictions = linear.apply_saved_model(
        store, _RIDGE, examples, (_LOWEST + _HIGHEST) / 2
    )
    return predictions.selectExpr(
        KEY, "holdout", "score", "estimate AS predicted_score"
    )


def _rmse(prediction: Column) -> Column:
    return sqrt(avg(F.pow(col("score") - prediction, 2)))
