"""Principal component analysis (PCA) of standardised features."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from celscope import rules
from celscope.operators.pearson import compute_pearson

# An eigenvector's sign is arbitrary, so normalise it: the first loading whose magnitude exceeds this is made positive.
_SIGN_LOADING_THRESHOLD = 0.1


def principal_components(
    df: DataFrame, features: Sequence[str] = rules.SCALING_FEATURES
) -> DataFrame:
    """Return the loading, eigenvalue and explained variance ratio per component and non-constant feature.

    The feature columns must have no missing values. The correlation matrix is computed on the cluster,
    and only that matrix, one entry per feature pair, is collected and decomposed on the driver.
    """
    corr_rows = (
        compute_pearson(df, combinations_with_replacement(features, 2))
        .dropna(subset=["r"])
        .collect()
    )
    corr_by_pair = {frozenset((row.col_x, row.col_y)): row.r for row in corr_rows}
    varying_features = [name for name in features if frozenset([name]) in corr_by_pair]
    num_features = len(varying_features)
    corr_matrix = np.array(
        [
            corr_by_pair[frozenset((x, y))]
            for x in varying_features
            for y in varying_features
        ]
    ).reshape(num_features, num_features)

    ascending_values, ascending_vectors = np.linalg.eigh(corr_matrix)
    eigenvalues = np.repeat(ascending_values[::-1], num_features)
    columns = {
        "component": np.repeat(
            np.arange(1, num_features + 1, dtype=np.int32), num_features
        ),
        "feature": pa.array(varying_features * num_features, pa.string()),
        "loading": np.ravel(
            [_normalise_sign(vector) for vector in ascending_vectors.T[::-1]]
        ),
        "eigenvalue": eigenvalues,
        "explained_share": eigenvalues / num_features,
    }
    return df.sparkSession.createDataFrame(pa.table(columns))


def _normalise_sign(vector: np.ndarray) -> np.ndarray:
    return (
        -vector
        if vector[np.argmax(np.abs(vector) > _SIGN_LOADING_THRESHOLD)] < 0
        else vector
    )
