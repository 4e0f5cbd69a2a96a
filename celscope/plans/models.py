"""Machine learning queries: clustering, PCA, and score, drop risk and genre prediction."""

from pyspark.sql import DataFrame, SparkSession

from celscope.models.components import principal_components
from celscope.models.drop_risk import train_drop_risk_model
from celscope.models.genres import train_genre_model
from celscope.models.score import train_score_model
from celscope.models.segments import segment_titles
from celscope.plans import inputs
from celscope.sources.workspace import new_output_location


def title_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster titles into eight segments by score, audience, length and retention."""
    return segment_titles(
        inputs.load_complete_features(spark, data_dir),
        output or new_output_location(spark, "segments"),
    )


def feature_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the seven standardised features and their explained variance."""
    return principal_components(inputs.load_complete_features(spark, data_dir))


def score_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a score for every title, including unscored titles."""
    output = output or new_output_location(spark, "score-model")
    return train_score_model(inputs.catalog(spark, data_dir), output).predictions


def drop_risk_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each title's risk of a drop rate of 10% or more."""
    output = output or new_output_location(spark, "drop-risk-model")
    return train_drop_risk_model(inputs.catalog(spark, data_dir), output).predictions


def genre_suggestion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a genre for every title, so that the genre filter can find titles with no listed genres."""
    output = output or new_output_location(spark, "genre-model")
    return train_genre_model(inputs.load_titles(spark, data_dir), output).predictions
