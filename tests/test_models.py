import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from celscope import rules
from celscope.models import drop_risk, genres, score, segments
from celscope.models.components import principal_components
from celscope.models.training import QUALITY, is_holdout
from celscope.plans import inputs
from celscope.schema import STATS_COLUMNS
from celscope.sources.publication import Publication
from celscope.sources.workspace import materialize
from tests.support import (
    assert_same_rows,
    make_catalog,
    count_shuffled_rows,
    collect_sorted_rows,
)

# One title with no attributes set, and one with unseen categories and out-of-range values.
UNSEEN_TITLES = [
    {},
    {
        "type": "New",
        "genres": ["New"],
        "studios": ["New"],
        "members": 1e300,
        "year": -5,
        "episodes": -1,
    },
]
LIST_COLUMNS = ("genres_list", "studios_list", "themes_list")


@pytest.fixture(scope="module")
def catalog(spark, data_root):
    return materialize(inputs.catalog(spark, str(data_root / "sf0.01")))


@pytest.fixture(scope="module")
def features(spark, data_root):
    return inputs.materialize_complete_features(spark, str(data_root / "sf0.01"))


def overwrite_holdout_column(catalog, column, value):
    return catalog.withColumn(
        column, when(is_holdout(), lit(value)).otherwise(col(column))
    )


def to_pandas_by_title(df):
    return df.toPandas().set_index("title_id").sort_index()


def test_score_model_beats_mean_baseline_without_holdout_leakage(
    spark, catalog, tmp_path, output
):
    predictions = to_pandas_by_title(
        score.train_score_model(catalog, output).predictions
    )
    holdout_pdf = predictions[predictions.holdout]
    train_pdf = predictions[~predictions.holdout]
    rmse, baseline_rmse = (
        np.sqrt(((holdout_pdf.score - predicted) ** 2).mean())
        for predicted in (holdout_pdf.predicted_score, train_pdf.score.mean())
    )
    assert len(predictions) == catalog.count()
    assert predictions.predicted_score.between(0, 10).all()
    assert rmse < 0.8 * baseline_rmse

    store = Publication(spark, output)
    assert store.notes[QUALITY] == pytest.approx(
        {
            "holdout_titles": holdout_pdf.score.count(),
            "rmse": rmse,
            "baseline_rmse": baseline_rmse,
        }
    )
    assert (
        to_pandas_by_title(
            score.predict_scores(store, make_catalog(spark, UNSEEN_TITLES))
        )
        .predicted_score.between(0, 10)
        .all()
    )

    retrained = score.train_score_model(
        overwrite_holdout_column(catalog, "score", 1.0).drop("rank"),
        str(tmp_path / "again"),
    )
    assert np.allclose(
        to_pandas_by_title(retrained.predictions).predicted_score,
        predictions.predicted_score,
        rtol=0,
        atol=1e-7,
    )


def test_drop_risk_model_has_high_auc_and_is_calibrated_without_holdout_leakage(
    spark, catalog, tmp_path, output
):
    trained = drop_risk.train_drop_risk_model(catalog, output)
    predictions = to_pandas_by_title(trained.predictions)
    holdout_pdf = predictions[predictions.holdout].dropna().astype({"high_drop": bool})
    auc = (
        holdout_pdf.risk[holdout_pdf.high_drop].to_numpy()[:, None]
        > holdout_pdf.risk[~holdout_pdf.high_drop].to_numpy()
    ).mean()
    assert predictions.risk.between(0, 1).all()
    assert auc > 0.82
    assert trained.quality["auc"] == pytest.approx(auc, abs=0.005)
    assert holdout_pdf.risk.mean() == pytest.approx(
        holdout_pdf.high_drop.mean(), abs=0.03
    )

    details_only_df = catalog.drop(
        *STATS_COLUMNS, "completion_ratio", "backlog_ratio", "drop_rate"
    )
    assert_same_rows(
        drop_risk.predict_drop_risk(Publication(spark, output), details_only_df),
        trained.predictions.select("title_id", "risk"),
    )

    retrained = drop_risk.train_drop_risk_model(
        overwrite_holdout_column(catalog, "drop_rate", 1.0), str(tmp_path / "again")
    )
    assert np.allclose(
        to_pandas_by_title(retrained.predictions).risk,
        predictions.risk,
        rtol=0,
        atol=1e-7,
    )


def test_genre_model_beats_most_frequent_baseline_without_holdout_leakage(
    spark, catalog, tmp_path, output
):
    trained = genres.train_genre_model(catalog, output)
    titles_pdf = to_pandas_by_title(
        trained.predictions.join(catalog.select("title_id", "genres_list"), "title_id")
    )
    train_genre_counts = (
        titles_pdf.genres_list[~titles_pdf.holdout].map(set).explode().value_counts()
    )
    holdout_pdf = titles_pdf[titles_pdf.holdout & titles_pdf.has_genres]
    hit_rate = np.mean(
        [
            genre in labels
            for genre, labels in zip(
                holdout_pdf.suggested_genre, holdout_pdf.genres_list
            )
        ]
    )
    baseline_hit_rate = np.mean(
        [train_genre_counts.index[0] in labels for labels in holdout_pdf.genres_list]
    )
    assert titles_pdf.suggested_genre.isin(train_genre_counts.index).all()
    assert hit_rate > baseline_hit_rate + 0.25
    assert trained.quality == pytest.approx(
        {
            "holdout_titles": len(holdout_pdf),
            "hit_rate": hit_rate,
            "baseline_hit_rate": baseline_hit_rate,
        }
    )
    unseen_predictions_df = genres.suggest_genres(
        Publication(spark, output),
        make_catalog(spark, UNSEEN_TITLES).drop("genres", "genres_list"),
    )
    assert to_pandas_by_title(unseen_predictions_df).suggested_genre.isin(
        train_genre_counts.index
    ).tolist() == [True, True]

    retrained = genres.train_genre_model(
        overwrite_holdout_column(catalog, "genres_list", ["Leak"]),
        str(tmp_path / "again"),
    )
    assert_same_rows(
        retrained.predictions.drop("has_genres"), trained.predictions.drop("has_genres")
    )


def test_rare_genre_is_suggested_when_features_are_predictive(spark, output):
    common_rows = [
        {
            "title": f"Tale {n}",
            "themes": [f"Theme {n % 7}"],
            "genres": [f"Genre {n % 7}"],
        }
        for n in range(3000)
    ]
    rare_rows = [
        {
            "title": "Tale",
            "themes": ["Tea"],
            "studios": ["Kettle"],
            "genres": ["Ceremony"],
        }
    ] * 5
    predictions = genres.train_genre_model(
        make_catalog(spark, common_rows + rare_rows), output
    ).predictions
    suggested_df = predictions.where("suggested_genre = 'Ceremony'")
    assert collect_sorted_rows(suggested_df, "title_id") == [
        (title_id,) for title_id in range(3000, 3005)
    ]


def test_genre_inference_does_not_shuffle_every_token_candidate_pair(
    spark, as_if_large, monkeypatch, output
):
    labeled_rows = [
        {"title": f"Tale w{n}", "genres": [f"Genre {n}"]}
        for n in range(20)
        for _ in range(5 + n)
    ]
    long_title_rows = [
        {"title": " ".join(f"w{(n + offset) % 21}" for offset in range(15))}
        for n in range(500)
    ]
    titles_df = materialize(
        make_catalog(spark, labeled_rows + long_title_rows).select(
            "title_id", "title", "type", "source", *LIST_COLUMNS
        )
    )
    expected = collect_sorted_rows(
        genres.train_genre_model(titles_df, output).predictions,
        "title_id",
        "suggested_genre",
    )
    token_count = 5 * len(labeled_rows) + 18 * len(long_title_rows)
    assert len({genre for _, genre in expected}) > 10
    assert (
        count_shuffled_rows(
            genres.suggest_genres(Publication(spark, output), titles_df)
        )
        < 3 * token_count
    )

    for broadcast_bytes in (0, 7000):
        monkeypatch.setattr(genres, "COMMON_WEIGHT_BYTES", broadcast_bytes)
        suggested_df = genres.suggest_genres(Publication(spark, output), titles_df)
        assert count_shuffled_rows(suggested_df) < 3 * token_count
        assert collect_sorted_rows(suggested_df) == expected


@pytest.mark.parametrize(
    ("train", "column"),
    [
        (score.train_score_model, "predicted_score"),
        (drop_risk.train_drop_risk_model, "risk"),
    ],
)
def test_small_studio_affects_predictions_for_its_titles(spark, output, train, column):
    large_studio_rows = [
        {"studios": ["Big"], "score": 5 + n % 2, "dropped": n % 2, "total": 2}
        for n in range(2000)
    ]
    small_studio_rows = [
        {"studios": ["Small"], "score": 9, "dropped": 1, "total": 2}
    ] * 5
    predictions = to_pandas_by_title(
        train(
            make_catalog(spark, large_studio_rows + small_studio_rows), output
        ).predictions
    )[column]
    assert predictions[2000] > 1.1 * predictions[0]


@pytest.mark.parametrize(
    ("train", "column", "learnt", "fallback"),
    [
        (score.train_score_model, "predicted_score", 7, 5),
        (drop_risk.train_drop_risk_model, "risk", 1, 0.5),
        (genres.train_genre_model, "suggested_genre", "Only", "Unknown"),
    ],
)
def test_models_handle_single_row_and_empty_training_sets(
    spark, output, train, column, learnt, fallback
):
    labeled_row = {"score": 7, "dropped": 1, "total": 2, "genres": ["Only"]}
    assert (
        collect_sorted_rows(
            train(make_catalog(spark, [{}, labeled_row]), output).predictions, column
        )
        == [(learnt,)] * 2
    )
    assert (
        collect_sorted_rows(
            train(make_catalog(spark, [labeled_row, {}]), output).predictions, column
        )
        == [(fallback,)] * 2
    )


def test_segments_are_compact_converged_and_deterministic(
    spark, features, tmp_path, output
):
    result_df = segments.segment_titles(features, output)
    assignments = to_pandas_by_title(result_df)
    features_pdf = to_pandas_by_title(features)
    standardized = (features_pdf - features_pdf.mean()) / features_pdf.std()
    centroids = standardized.groupby(assignments.segment).mean()
    distances = np.linalg.norm(
        standardized.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert assignments.segment.between(0, 7).all()
    assert np.allclose(
        assignments.distance,
        np.linalg.norm(
            standardized - centroids.loc[assignments.segment].to_numpy(), axis=1
        ),
    )
    assert np.mean(assignments.distance <= distances.min(axis=1) + 1e-9) > 0.99
    assert (assignments.distance**2).sum() < 0.5 * (standardized**2).sum().sum()

    store = Publication(spark, output)
    assert np.allclose(
        store.read(segments.SEGMENT_MEANS)
        .orderBy("segment")
        .drop("segment", "titles")
        .toPandas(),
        centroids,
    )
    assert store.read(segments.SCALING).first().score_deviation == pytest.approx(
        features_pdf.score.std()
    )
    assert_same_rows(
        segments.segment_titles(
            features.repartition(3, "score"), str(tmp_path / "again")
        ),
        result_df,
    )


def test_titles_with_identical_features_share_one_segment(spark, output):
    df = spark.range(20).selectExpr("id AS title_id", "3d AS score")
    assert collect_sorted_rows(
        segments.segment_titles(df, output, ["score"]).drop("title_id").distinct()
    ) == [(0, 0)]


def test_pca_reconstructs_correlation_matrix_of_non_constant_features(features):
    non_constant_features = [
        name for name in rules.SCALING_FEATURES if name != "episodes"
    ]
    components_pdf = principal_components(
        features.withColumn("episodes", lit(0.1))
    ).toPandas()
    loadings = (
        components_pdf.pivot(index="feature", columns="component", values="loading")
        .loc[non_constant_features]
        .to_numpy()
    )
    per_component = components_pdf.groupby("component").first()
    assert len(components_pdf) == 36
    assert np.allclose(
        loadings @ np.diag(per_component.eigenvalue) @ loadings.T,
        to_pandas_by_title(features)[non_constant_features].corr(),
        atol=1e-10,
    )
    assert np.allclose(loadings.T @ loadings, np.eye(6))
    assert per_component.eigenvalue.is_monotonic_decreasing
    assert per_component.explained_share.sum() == pytest.approx(1)
    assert all(vector[np.abs(vector) > 0.1][0] > 0 for vector in loadings.T)
    assert principal_components(features.limit(1)).count() == 0
