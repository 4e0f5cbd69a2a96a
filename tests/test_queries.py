"""Compare the predefined queries with their reference SQL and check their physical plans."""

import re

import pytest

from celscope import rules
from celscope.errors import InputError
from celscope.jobs.catalog import CATALOG
from celscope.operators.selection import Filters, select_titles
from celscope.plans import exploration, inputs, insights, statistics, steps, streams
from celscope.plans.equivalent_sql import list_sql_queries
from celscope.plans.index import get_all_queries
from celscope.sources.publication import publish_table
from tests.support import assert_matches_sql, collect_sorted_rows, write_tables

QUERIES = get_all_queries()

# Single-step queries add no logic of their own, and streaming queries run on the edge-case tables in their own tests.
MAIN_QUERIES = [
    name
    for name in list_sql_queries()
    if QUERIES[name].__module__ not in (steps.__name__, streams.__name__)
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(spark, data_root, plan_of, name):
    data_dir = str(data_root / "sf0.01")
    result_df = QUERIES[name](spark, data_dir)
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan_of(result_df))
    assert_matches_sql(result_df, name, data_dir)


@pytest.mark.parametrize("name", MAIN_QUERIES)
def test_query_matches_reference_sql_on_edge_case_tables_with_skewed_keys(
    spark, awkward_dir, as_if_large, far_from_utc, name
):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)


def test_columns_are_pruned_and_parsed_once(spark, data_root, plan_of):
    plan = plan_of(exploration.top_studios(spark, str(data_root / "sf0.001")))
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<start_date:string,year:string,score:string,studios:string>"
    ]
    assert plan.count("try_cast(score") == plan.count("substring(studios") == 1
    assert "TakeOrderedAndProject" in plan


def test_window_group_limit_is_applied_before_the_shuffle(spark, data_root, plan_of):
    plan = plan_of(insights.genre_top_titles(spark, str(data_root / "sf0.001")))
    assert re.search(r"WindowGroupLimit\n.*\n.*12, Partial", plan)


def test_filters_are_pushed_down_to_published_catalog_scan(
    spark, data_root, output, plan_of
):
    catalog = publish_table(
        inputs.catalog(spark, str(data_root / "sf0.001")), output, CATALOG
    )
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)",
        plan_of(select_titles(catalog, Filters(score_lo=7, selected_type="TV"))),
    )
    assert "EqualTo(type,TV)" in pushed_filters
    assert "GreaterThanOrEqual(score,7.0)" in pushed_filters


@pytest.mark.parametrize(
    ("name", "kind"),
    [("custom_selection", "Movie"), ("filter_type", "Movie"), ("apply_filters", "TV")],
)
def test_type_filter_is_pushed_down_to_raw_file_scan(
    spark, data_root, plan_of, name, kind
):
    assert f"EqualTo(type,{kind})" in plan_of(
        QUERIES[name](spark, str(data_root / "sf0.001"))
    )


def test_filters_do_not_reparse_dates_or_lists(spark, data_root, plan_of):
    plan = plan_of(exploration.custom_selection(spark, str(data_root / "sf0.001")))
    assert plan.count("try_cast(start_date") == plan.count("substring(genres") == 1
    assert (
        plan_of(exploration.yearly_trend(spark, str(data_root / "sf0.001"))).count(
            "try_cast(start_date"
        )
        == 1
    )


def test_tables_of_any_size_are_read_without_a_shuffle(spark, data_root, plan_of):
    assert "Exchange" not in plan_of(
        QUERIES["list_features"](spark, str(data_root / "sf0.1"))
    )


def test_dataset_shape_avoids_a_join(spark, data_root, plan_of):
    assert "Join" not in plan_of(steps.dataset_shape(spark, str(data_root / "sf0.001")))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith(("sample_", "approx_"))]
)
def test_samples_and_sketches_preserve_scan_parallelism(
    spark, data_root, plan_of, name
):
    assert "Coalesce" not in plan_of(QUERIES[name](spark, str(data_root / "sf0.001")))


@pytest.fixture(scope="module")
def three_films_and_a_series(tmp_path_factory):
    base_row = {
        "members": "10",
        "favorites": "1",
        "episodes": "1",
        "completed": "5",
        "total": "10",
        "year": "2000",
    }
    rows = [
        base_row
        | {
            "title_id": n,
            "type": "Movie" if n else "TV",
            "score": str(n),
            "dropped": str(n),
            "genres": f"G{n}",
        }
        for n in range(4)
    ]
    return write_tables(
        tmp_path_factory.mktemp("films"), title_details=rows, title_stats=rows
    )


def test_distributions_accept_any_numeric_column(spark, three_films_and_a_series):
    movie_filters = Filters(0, 10, 2000, 2000, selected_type="Movie")
    for column in rules.SCALING_FEATURES:
        assert (
            sum(
                n
                for n, in collect_sorted_rows(
                    steps.histogram(
                        spark, three_films_and_a_series, column, movie_filters
                    ),
                    "titles",
                )
            )
            == 3
        )
    assert collect_sorted_rows(
        steps.box_summary(spark, three_films_and_a_series, "drop_rate", movie_filters),
        "n",
        "median",
    ) == [(3, 0.2)]
    with pytest.raises(InputError, match="no numeric column title"):
        steps.histogram(spark, three_films_and_a_series, "title", movie_filters)


def test_chart_queries_apply_filters(spark, three_films_and_a_series):
    args = (spark, three_films_and_a_series, Filters(score_hi=2, selected_type="Movie"))
    assert collect_sorted_rows(
        exploration.sample_score_completion(*args), "title_id"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(exploration.top_genres(*args, top_n=1)) == [("G1", 1, 1)]
    histogram_df = statistics.scaled_histograms(*args).filter(
        "feature = 'score' AND version = 'Min-Max'"
    )
    assert collect_sorted_rows(histogram_df, "bin", "titles") == [(1, 1), (40, 1)]
