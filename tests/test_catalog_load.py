from pathlib import Path
from urllib.parse import urlparse

import pytest

from celscope.errors import MalformedInputError, MissingInputError, DuplicateKeyError
from celscope.jobs.catalog import load_catalog, read_catalog
from celscope.plans import loading
from celscope.schema import CATALOG_COLUMNS
from celscope.sources.csv_files import read_csv_inputs, write_csv_inputs
from celscope.sources.publication import Publication
from celscope.sources.workspace import get_checkpoint_dir
from tests.support import (
    DETAILS_HEADER,
    STATS_HEADER,
    assert_same_rows,
    make_df,
    generate_random_texts,
    settings,
    collect_sorted_rows,
)


def write_inputs(input_dir, details_lines, stats_lines):
    (input_dir / "details.csv").write_text("\n".join(details_lines), encoding="utf-8")
    (input_dir / "stats.csv").write_text("\n".join(stats_lines), encoding="utf-8")
    return str(input_dir)


def test_error_lists_all_missing_inputs(spark, tmp_path, output):
    with pytest.raises(MissingInputError, match="lacks details.csv and stats.csv"):
        load_catalog(spark, str(tmp_path), output)


def test_error_lists_all_missing_columns(spark, tmp_path, output):
    input_dir = write_inputs(
        tmp_path, [DETAILS_HEADER], ["title_id,watching,completed,dropped"]
    )
    with pytest.raises(
        MissingInputError, match="lacks the columns plan_to_watch, total"
    ):
        load_catalog(spark, input_dir, output)


def test_csv_round_trip_preserves_text_and_keys(spark, tmp_path):
    titles = [
        "a,b",
        '"',
        '""x',
        "back\\",
        '\\"',
        " pad ",
        "l\nf",
        "cr\r\nlf",
        "c\rr",
        "#1",
        "\N{BYTE ORDER MARK}x",
        "é" * 70_000,
        None,
    ]
    titles += generate_random_texts(5000, "a,\"'\\ \t\r\n#\0", longest=6)
    keys = [-(2**63), 2**63 - 1, *range(len(titles) - 2)]
    details_df = make_df(
        spark,
        "title_details",
        [
            {"title_id": key, "title": text, "themes": text}
            for key, text in zip(keys, titles)
        ],
    )
    stats_df = make_df(spark, "title_stats", [])
    write_csv_inputs(details_df, stats_df, str(tmp_path))
    for actual_df, expected_df in zip(
        read_csv_inputs(spark, str(tmp_path)), (details_df, stats_df)
    ):
        assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("multiline", [True, False])
def test_resolves_columns_by_name_and_preserves_extra_columns(
    spark, tmp_path, output, multiline
):
    input_dir = write_inputs(
        tmp_path,
        [
            f"\N{BYTE ORDER MARK}note,image.url,{DETAILS_HEADER}",
            "left,x.png,1,One,TV,,,2001,7.5,,200",
        ],
        [
            "total,members,plan_to_watch,dropped,completed,watching,note,title_id",
            "8,999,1,1,2,4,right,1",
            "1,1,1,1,1,1,orphan,2",
        ],
    )
    catalog_df = load_catalog(spark, input_dir, output, multiline)
    assert catalog_df.columns == [
        *CATALOG_COLUMNS,
        "members_x",
        "note_x",
        "image.url",
        "members_y",
        "note_y",
    ]
    columns = (
        "title",
        "members",
        "on_hold",
        "completion_ratio",
        "image.url",
        "note_x",
        "note_y",
        "members_y",
    )
    assert collect_sorted_rows(catalog_df, *columns) == [
        ("One", 200, None, 0.25, "x.png", "left", "right", "999")
    ]


def test_merges_schemas_across_files_of_one_input(spark, tmp_path):
    (tmp_path / "details.csv").write_text(DETAILS_HEADER)
    stats_dir = tmp_path / "stats.csv"
    stats_dir.mkdir()
    with pytest.raises(MissingInputError, match="holds no file"):
        read_csv_inputs(spark, str(tmp_path))

    (stats_dir / "a 100%.csv").write_text(f"{STATS_HEADER}\n1,10,,,,,11")
    (stats_dir / "b.csv").write_text(
        "note,total,plan_to_watch,dropped,completed,watching,title_id\r\nx,22,,,,20,2\r\n"
    )
    (stats_dir / "c.csv").write_text(f"{STATS_HEADER}\n3,30,,,,,33")
    (stats_dir / "empty.csv").touch()
    _, stats_df = read_csv_inputs(spark, str(tmp_path))
    expected = [(1, "10", "11", None), (2, "20", "22", "x"), (3, "30", "33", None)]
    assert (
        collect_sorted_rows(stats_df, "title_id", "watching", "total", "note")
        == expected
    )

    (stats_dir / "headless.csv").write_text("4,40,,,,,44")
    with pytest.raises(
        MissingInputError, match="headless.csv lacks the columns title_id"
    ):
        read_csv_inputs(spark, str(tmp_path))


def test_failed_load_publishes_nothing_and_can_be_retried(spark, tmp_path, output):
    duplicate_stats = [STATS_HEADER, "9", "9"]
    with pytest.raises(DuplicateKeyError):
        load_catalog(
            spark,
            write_inputs(tmp_path, [DETAILS_HEADER, "1,One"], duplicate_stats),
            output,
        )
    with pytest.raises(MissingInputError):
        read_catalog(spark, output)

    for _ in range(2):
        load_catalog(
            spark,
            write_inputs(tmp_path, [DETAILS_HEADER, "1,One"], [STATS_HEADER]),
            output,
        )
    with pytest.raises(DuplicateKeyError):
        load_catalog(
            spark,
            write_inputs(tmp_path, [DETAILS_HEADER, "2,Two"], duplicate_stats),
            output,
        )
    assert collect_sorted_rows(read_catalog(spark, output), "title_id", "title") == [
        (1, "One")
    ]


# These records are intentionally malformed.
@pytest.mark.parametrize(
    ("records", "multiline", "complaint"),
    [
        (['1,"Open', "2,Two", "3,Three"], True, "leaves a quote open"),
        (['1,"One"', '2,"Cut ""off""'], True, "leaves a quote open"),
        (['1,"Two', 'lines"'], False, "leaves a quote open"),
        (['1,"Two', 'lines"', '2,"Two"\r', "3"], True, "mixes line endings"),
        (['1,"Open', '2,"Two, too",TV'], True, "has text after a closing quote"),
        (
            ["1,One", "2,Hello, World" + "," * 14, "3"],
            True,
            "has a record with more fields",
        ),
        (["1,Hello, World" + ",x" * 14], False, "has a record with more fields"),
    ],
)
def test_malformed_file_is_reported_and_nothing_is_published(
    spark, tmp_path, output, records, multiline, complaint
):
    with pytest.raises(MalformedInputError, match=f"details.csv {complaint}"):
        load_catalog(
            spark,
            write_inputs(tmp_path, [DETAILS_HEADER, *records], [STATS_HEADER]),
            output,
            multiline,
        )
    assert Publication(spark, output).version == 0


def test_preserves_quoted_newlines_and_unescaped_quotes_across_crlf_file_splits(
    spark, tmp_path
):
    cases = {
        '"a\r\nb"': "a\r\nb",
        '5" disc': '5" disc',
        '"c,"': "c,",
        '"\n\n"",\n"': '\n\n",\n',
        "plain": "plain",
    }
    records = [f"{key},{raw_value}" for key, raw_value in enumerate([*cases] * 20)]
    input_dir = write_inputs(
        tmp_path, ["\r\n".join([DETAILS_HEADER, *records, ""])], [STATS_HEADER]
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "101"}):
        details_df, _ = read_csv_inputs(spark, input_dir)
    assert collect_sorted_rows(details_df, "title_id", "title") == list(
        enumerate([*cases.values()] * 20)
    )


def test_load_cleans_up_staged_files(spark, data_root, output):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    paths_before = set(checkpoint_dir.iterdir())
    loading.catalog_load(spark, str(data_root / "sf0.001"), output)
    assert set(checkpoint_dir.iterdir()) == paths_before
