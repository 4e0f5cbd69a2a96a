"""The exploration and statistics report views, each built as one long-format table of all its sections."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from celscope import rules
from celscope.functions.features import era_order, first_match, fill_unknown
from celscope.functions.numeric import round_for_comparison
from celscope.operators import breakdowns, correlation, distributions, quality, scaling
from celscope.operators.joins import union_all
from celscope.operators.ordered import moving_average, get_top_n_per_group
from celscope.schema import KEY
from celscope.sources.workspace import materialize

EXPLORATION_SECTIONS = ("kpi", "type", "source", "genre", "studio", "era", "year")
STATISTICS_SECTIONS = ("shape", "missing", "histogram", "box", "scaling", "correlation")

# The only columns that the statistics view reads from the selection.
STATISTICS_COLUMNS = tuple(
    dict.fromkeys([KEY, *rules.SCALING_FEATURES, *rules.CORRELATED_COLUMNS])
)


def build_exploration_sections(
    selection: DataFrame,
    catalog: DataFrame,
    top_n: Column | int = rules.TOP_N,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the KPIs, breakdowns, rankings and yearly trend in one pass over the selection.

    Each title is exploded into one row per section and label, so a single aggregation covers all sections.
    """
    labels = {
        "kpi": lit(rules.ALL_TYPES),
        "type": fill_unknown("type"),
        "source": col("source_class"),
        "studio": col("primary_studio"),
        "era": col("release_era"),
        "year": lit(None),
    }
    section = col("section")
    is_year = col("section") == "year"
    exploded_labels = posexplode(concat(array(*labels.values()), "genres_list")).alias(
        "slot", "label"
    )
    groups = (
        selection.select(
            *by, "year_clean", "score", "episodes", "members", exploded_labels
        )
        .withColumn("section", coalesce(get(lit(list(labels)), "slot"), lit("genre")))
        .groupBy(
            *by, section, "label", when(is_year, col("year_clean")).alias("year_clean")
        )
        .agg(
            breakdowns.title_count("n"),
            count("score").alias("scored"),
            *breakdowns.mean_columns("score", "episodes", "members"),
        )
        .filter(~is_year | col("year_clean").isNotNull())
        .filter(
            (section != "studio")
            | breakdowns.is_rankable_studio(col("label"), col("scored"))
        )
    )
    sort_key = first_match(
        [
            (section == "studio", -round_for_comparison("avg_score")),
            (section == "era", era_order("label")),
            (is_year, col("year_clean")),
        ],
        -col("n"),
    )
    ranked = get_top_n_per_group(
        groups,
        [*by, "section"],
        [sort_key],
        "label",
        when(section.isin("genre", "studio"), top_n),
    )
    moving_averages = (
        when(is_year, moving_average(name, [*by, "section"], "position")).alias(
            f"{name}_ma3"
        )
        for name in ("n", "avg_score")
    )
    return ranked.select(
        *by,
        *(
            "section",
            "position",
            "label",
            "year_clean",
            "n",
            "avg_score",
            "avg_episodes",
            "avg_members",
        ),
        *moving_averages,
        when(section == "kpi", breakdowns.distinct_genre_count(catalog)).alias(
            "available_genres"
        ),
    )


def profile_catalog(catalog: DataFrame) -> dict:
    """Return the ``rows`` and ``columns`` counts and ``missing`` percentages of the unfiltered catalogue."""
    profile = quality.missing_profile(catalog).collect()
    missing_pcts = {row.column_name: row.missing_pct for row in profile}
    return {
        "rows": profile[0].rows,
        "columns": len(catalog.columns),
        "missing": missing_pcts,
    }


def build_statistics_sections(
    selection: DataFrame,
    profile: dict,
    scaling_feature: str = "score",
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the shape, missing-value, distribution, scaling and correlation sections as metric/value rows.

    ``profile`` is the result of ``profile_catalog``. Sections with too little data are omitted. The selection
    is scanned three times: for score counts, for its row count and scaling moments, and for correlations.
    """
    score_counts = distributions.value_counts(selection, "score", by)
    histogram = distributions.compute_histogram(score_counts, by)
    box = distributions.compute_box_summary(score_counts, by)
    is_complete = reduce(
        and_, (col(name).isNotNull() for name in rules.SCALING_FEATURES)
    )
    moments = scaling.scaled_moments(when(is_complete, col(scaling_feature))).alias(
        "versions"
    )
    stats = materialize(selection.groupBy(*by).agg(breakdowns.title_count(), moments))
    matrix = correlation.compute_correlation_matrix(selection, by=by)
    return union_all(
        [
            _build_overview(stats.filter("titles > 0"), profile, by),
            _build_section(
                "histogram", histogram, by, col("bin"), ["bin_lo", "bin_hi", "titles"]
            ),
            _build_section("box", box, by, lit("score"), box.drop(*by).columns),
            _build_section(
                "scaling",
                stats.select(*by, inline("versions")),
                by,
                col("version"),
                ["mean", "variance"],
            ),
            matrix.selectExpr(
                *by,
                "'correlation' AS section",
                "col_x AS item",
                "col_y AS metric",
                "r AS value",
            ),
        ]
    )


def _build_overview(
    title_counts: DataFrame, profile: dict, by: Sequence[str]
) -> DataFrame:
    shape = {
        "rows": lit(profile["rows"]),
        "filtered_rows": col("titles"),
        "columns": lit(profile["columns"]),
    }
    metric_structs = _build_metric_structs("shape", lit("catalog"), shape)
    for column, missing_pct in profile["missing"].items():
        metric_structs += _build_metric_structs(
            "missing", lit(column), {"missing_pct": lit(missing_pct)}
        )
    return title_counts.select(*by, inline(array(*metric_structs)))


def _build_section(
    name: str, df: DataFrame, by: Sequence[str], item: Column, metrics: Sequence[str]
) -> DataFrame:
    metric_structs = _build_metric_structs(
        name, item, {metric: col(metric) for metric in metrics}
    )
    return df.select(*by, inline(array(*metric_structs)))


def _build_metric_structs(
    section: str, item: Column, values: Mapping[str, Column]
) -> list[Column]:
    key_columns = (lit(section).alias("section"), item.cast("string").alias("item"))
    return [
        struct(
            *key_columns,
            lit(metric).alias("metric"),
            value.cast("double").alias("value"),
        )
        for metric, value in values.items()
    ]
