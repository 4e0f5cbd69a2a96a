from celscope.cli import main
from celscope.sources.publication import Publication
from tests.support import DETAILS_HEADER, STATS_HEADER, collect_sorted_rows


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "The twelve genres listed most often." in capsys.readouterr().out


def test_query_can_be_published(spark, data_root, output, capsys):
    assert (
        main(
            ["query", "missing_profile", str(data_root / "sf0.001"), "--output", output]
        )
        == 0
    )
    assert "missing_pct" in capsys.readouterr().out
    assert Publication(spark, output).read("missing_profile").count() == 6


def test_csv_load_report_and_export_end_to_end(spark, tmp_path, output, capsys):
    catalog_dir = str(tmp_path / "catalog")
    assert main(["load", str(tmp_path), catalog_dir]) == 1
    assert "lacks details.csv and stats.csv" in capsys.readouterr().err

    (tmp_path / "details.csv").write_text(
        f"{DETAILS_HEADER}\n1,Star,TV,,,2001,7\n2,Moon,TV,,,2002\n3,Sun,Movie,,,2003,8"
    )
    (tmp_path / "stats.csv").write_text(STATS_HEADER)
    assert main(["load", str(tmp_path), catalog_dir]) == 0
    assert (
        main(["exploration", catalog_dir, output, "--type", "TV", "--include-unscored"])
        == 0
    )
    assert (
        main(
            [
                "export",
                catalog_dir,
                output,
                "--year-lo",
                "2002",
                "--search",
                "^s",
                "--columns",
                "title",
            ]
        )
        == 0
    )
    publication = Publication(spark, output)
    assert collect_sorted_rows(
        publication.read("report").filter("section = 'kpi'"), "n", "avg_score"
    ) == [(2, 7)]
    assert collect_sorted_rows(publication.read("export")) == [(3, "Sun")]


def test_query_applies_filters_and_rejects_unsupported_options(
    spark, data_root, output, capsys
):
    data_dir = str(data_root / "sf0.001")
    assert (
        main(["query", "type_counts", data_dir, "--type", "Movie", "--output", output])
        == 0
    )
    assert collect_sorted_rows(
        Publication(spark, output).read("type_counts"), "type"
    ) == [("Movie",)]
    assert (
        main(["query", "missing_profile", data_dir, "--genre", "Drama", "--top-n", "3"])
        == 1
    )
    assert "takes no filters or top_n" in capsys.readouterr().err
