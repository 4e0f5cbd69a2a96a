"""Shared helpers for the predictive models: the holdout split and metrics reporting.

A training run atomically publishes the fitted model, the ``predictions`` made with the saved model, and the
holdout metrics, which are stored under ``quality`` in the release metadata.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from celscope.schema import KEY
from celscope.sources.publication import Publication

PREDICTIONS, QUALITY = "predictions", "quality"

_HOLDOUT_MODULUS = 5

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """Predictions for all titles and the model's holdout metrics."""

    predictions: DataFrame
    quality: dict[str, float | None]


def is_holdout() -> Column:
    """Return whether a title is in the holdout set. The split depends only on the key, so it is stable across runs."""
    return col(KEY) % _HOLDOUT_MODULUS == 0


def report_metrics(
    store: Publication, predictions: DataFrame, metrics: dict[str, float | None]
) -> TrainingResult:
    """Record the holdout metrics in the release metadata and log them."""
    store.notes[QUALITY] = metrics
    _log.info("Holdout quality of the model at %s: %s", store.folder.location, metrics)
    return TrainingResult(predictions, metrics)
