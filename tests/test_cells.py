import math
import random
import re
from datetime import date

import pytest

from celscope.functions import cells
from celscope.rules import MISSING_MARKERS
from tests.support import evaluate, generate_random_texts, settings

# The malformed values in this file are synthetic and intentionally corrupted.


def test_missing_markers_match_exactly(spark):
    non_markers = [" NA", "na", "NONE", " ", "Unknown"]
    assert (
        evaluate(spark, cells.text, [None, *MISSING_MARKERS, *non_markers])
        == [None] * (len(MISSING_MARKERS) + 1) + non_markers
    )


def test_parses_supported_number_formats(spark):
    cases = {
        "12": 12,
        " 012\t": 12,
        "+12.0": 12,
        "1.2E+01": 12,
        ".5": 0.5,
        "5.": 5,
        "-1": -1,
        "1e-999": 0,
        "\n7\r\n": 7,
    }
    assert evaluate(spark, cells.number, cases) == list(cases.values())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_numbers_parse_to_null(spark, ansi):
    invalid_values = [
        None,
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "1 2",
        "--1",
        "1.2.3",
        "1,000",
        "12d",
        "12f",
        "0x1p3",
        "Unknown",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "-1e999",
        "9" * 400,
        "\N{FULLWIDTH DIGIT ONE}",
        "1\N{NO-BREAK SPACE}",
        "\x001",
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, cells.number, invalid_values) == [None] * len(
            invalid_values
        )


def test_number_parsing_matches_python_on_random_text(spark):
    def parse_finite_float(value):
        try:
            return float(value) if math.isfinite(float(value)) else None
        except ValueError:
            return None

    texts = generate_random_texts(5000, "0129.eE+- \tdx", longest=6)
    assert evaluate(spark, cells.number, texts) == list(map(parse_finite_float, texts))


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_parses_dates_without_time_zone_conversion(spark, zone):
    cases = {
        "2001-01-01T00:00:00+09:00": date(2001, 1, 1),
        "1999-12-31 23:59 and\nmore": date(1999, 12, 31),
        "2000-02-29": date(2000, 2, 29),
    }
    cases |= dict.fromkeys(
        ["1900-02-29", "2001-02-30", "0000-00-00", "2001", "2001-1-1"]
    )
    cases |= dict.fromkeys([" 2001-01-01", "2001-01-01x", "2001-01-01\n"])
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(spark, cells.calendar_date, cases) == list(cases.values())


def test_parses_lists(spark):
    cases = {
        None: [],
        " ": [],
        "N/A": [],
        "[]": [],
        " [ ] ": [],
        " N/A": ["N/A"],
        "['A', ' B ', '']": ["A", "B"],
        "['A', 'A']": ["A", "A"],
        """["It's", 'X, Y']""": ["It's", "X, Y"],
        r"""['It\'s',"a\\" , "say \"hi\""]""": ["It's", "a\\", 'say "hi"'],
        "\N{IDEOGRAPHIC SPACE}['\N{NO-BREAK SPACE}A B\N{EM SPACE}']\n": ["A B"],
        "A, B,,": ["A", "B"],
        "two\nlines ,\tB": ["two\nlines", "B"],
        "['A'": ["['A'"],
        "['A', ": ["['A'"],
        "['A'] x": ["['A'] x"],
        "['A', 'B']]": ["['A'", "'B']]"],
        "('A', 'B')": ["('A'", "'B')"],
    }
    assert dict(zip(cases, evaluate(spark, cells.items, cases))) == cases


def test_lists_round_trip_through_repr(spark):
    rng = random.Random(3)
    lists = [
        [
            "".join(rng.choices("ab é,'\"\\[]", k=rng.randint(0, 5)))
            for _ in range(rng.randint(0, 4))
        ]
        for _ in range(3000)
    ]
    expected = [[item.strip() for item in items if item.strip()] for items in lists]
    assert evaluate(spark, cells.items, map(repr, lists)) == expected
    assert evaluate(
        spark, cells.trimmed_items, [*lists, None, [None]], "array<string>"
    ) == [*expected, [], []]


def test_malformed_list_parsing_matches_reference_parser(spark):
    quoted_pattern = "'[^']*'" + '|"[^"]*"'

    def parse_list(value):
        is_list = re.fullmatch(
            rf"\[ *(({quoted_pattern})( *, *({quoted_pattern}))*)? *\]", value.strip()
        )
        items = (
            [item[1:-1] for item in re.findall(quoted_pattern, value)]
            if is_list
            else value.split(",")
        )
        return list(filter(None, map(str.strip, items)))

    texts = [
        f"['{text}']"
        for text in generate_random_texts(
            5000, ["', '", "', '", *"ab,' \"[]"], longest=7
        )
    ]
    assert evaluate(spark, cells.items, texts) == list(map(parse_list, texts))


def test_parses_very_long_lists_without_truncation(spark):
    many_items = [f"Studio {n}" for n in range(50_000)]
    one_long_item = ['it\'s a "word" ' * 50_000 + "end"]
    assert evaluate(
        spark,
        cells.items,
        [repr(many_items), f" {many_items}", ",".join(many_items), repr(one_long_item)],
    ) == [many_items, many_items, many_items, one_long_item]
