"""Synthetic tables dominated by edge cases: invalid values, ties, nulls, duplicates and one hot key."""

import csv
import io
import random

from celscope.schema import DETAIL_COLUMNS, KEY, STATS_COLUMNS
from tests.support import timestamp_at

HOT_TITLE_ID = 7

# Deliberately malformed cell values, made up for the tests.
_INVALID_NUMBERS = [
    None,
    "",
    " ",
    "N/A",
    "NaN",
    "-",
    "Unknown",
    "1,000",
    "12d",
    "0x1p3",
    "inf",
    "1e999",
    "\N{FULLWIDTH DIGIT ONE}",
]
_TITLES = [
    None,
    "NA",
    " padded ",
    "Dr. Moon",
    'DRUM, "Live"',
    "ÉTOILE",
    "etoile",
    "two\nlines",
    "back\\slash\\",
    "#1",
    "звезда",
    "long " * 2000 + "dr!",
]
_TYPES = (
    ["TV"] * 6 + ["Movie"] * 4 + ["movie", "TV ", "All", "Unknown", "CM", "null", None]
)
_SOURCES = [
    "Manga",
    "Visual novel",
    "ORIGINAL game",
    " radio ",
    "Original",
    "Unknown",
    "N/A",
    None,
]
_DATES = [
    "2001-01-01T00:00:00+09:00",
    "1999-12-31 23:59",
    "2020-02-29",
    "2021-02-29",
    "0000-00-00",
    "2001",
    "2011-04-03x",
    None,
]
_YEARS = [
    "1999.5",
    "2000",
    "2010.0",
    "2011",
    "2020",
    "2021",
    "2026",
    "2027",
    None,
    None,
    None,
    "?",
]
_GENRES = [
    *["Action"] * 5,
    "action",
    "Sci-Fi",
    "Children's",
    "Crime, Noir",
    "Drama",
    "Unknown",
    "Féerie",
    " Drama ",
    "",
]
_STUDIOS = ["Hot"] * 9 + [
    "MADHOUSE",
    "Bones Film",
    "Unknown",
    "A & B, Ltd.",
    *(f"Studio {n}" for n in range(9)),
]
_THEMES = ["Robots", "Orbit", "Clubs", "robots"]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all six input tables, keyed by table name."""
    rng = random.Random(seed)
    keys = [-3, 0, 2**63 - 1, *range(1, 400)]
    return {
        "title_details": [_random_details(rng) | {KEY: key} for key in keys],
        "title_stats": [
            _random_stats(rng) | {KEY: key} for key in [*keys[20:], 900, 901]
        ],
        "detail_updates": _random_feed(
            rng,
            lambda: _random_details(rng, steady=True) | {"removed": rng.random() < 0.2},
        ),
        "stats_updates": _random_feed(rng, lambda: _random_stats(rng)),
        "csv_deliveries": [
            _random_delivery(rng, delivery_id) for delivery_id in range(60)
        ],
        "filter_presets": [
            {"preset_id": 1},
            {
                "preset_id": -2,
                "statistics_view": True,
                "search_text": "dr.",
                "selected_genres": [],
            },
            {
                "preset_id": 3,
                "score_lo": 9.0,
                "score_hi": 2.0,
                "include_unscored": True,
                "statistics_view": True,
            },
            {
                "preset_id": 4,
                "selected_type": "Nothing",
                "search_text": "(",
                "statistics_view": True,
            },
            {
                "preset_id": 5,
                "selected_genres": ["Action", "Action", None],
                "top_n": 1,
                "search_text": "^étoile$",
            },
            {
                "preset_id": 6,
                "score_lo": 7.0,
                "score_hi": 7.0,
                "include_unknown_year": True,
                "top_n": 0,
            },
            {
                "preset_id": 7,
                "selected_type": "TV",
                "year_lo": 2011,
                "top_n": 5000,
                "search_text": "[a-",
            },
        ],
    }


def _random_number_cell(draw: random.Random, value: float) -> str | None:
    return (
        draw.choice(_INVALID_NUMBERS)
        if draw.random() < 0.06
        else draw.choice(["{}", " {} ", "{:+.2f}", "{:E}"]).format(value)
    )


def _random_list_cell(draw: random.Random, candidates: list[str]) -> str | None:
    items = draw.choices(candidates, k=draw.choice([0, 1, 1, 2, 3]))
    serializations = [repr(items)] * 8 + [
        ", ".join(items),
        f"\N{IDEOGRAPHIC SPACE}{items!r} ",
        repr(items)[:-1],
        None,
    ]
    return draw.choice(serializations)


def _random_details(draw: random.Random, steady: bool = False) -> dict:
    """Generate a details row. With ``steady``, tracked columns rarely vary, so the history has unchanged runs."""
    members = draw.choice(
        [
            0,
            8,
            8,
            8,
            1024,
            draw.randint(1, 99),
            draw.randint(1, 10**6),
            draw.randint(1, 10**4),
        ]
    )
    row = {
        "title": draw.choice(_TITLES),
        "type": draw.choice(_TYPES),
        "source": draw.choice(_SOURCES),
        "start_date": draw.choice(_DATES),
        "year": draw.choice(_YEARS),
        "score": _random_number_cell(
            draw,
            draw.choice(
                [7, 7, 1.85, 9.34, *(round(draw.gauss(6.5, 0.8), 2) for _ in range(6))]
            ),
        ),
        "scored_by": _random_number_cell(draw, draw.randint(0, 120)),
        "members": _random_number_cell(draw, members),
        "favorites": _random_number_cell(draw, draw.randint(-1, 12)),
        "rank": (
            _random_number_cell(draw, draw.randint(1, 400))
            if draw.random() < 0.05
            else None
        ),
        "popularity": _random_number_cell(draw, 5),
        "episodes": _random_number_cell(
            draw, draw.choice([1, 1, 1, 0, -1, 5, 12, 125, 126])
        ),
        "genres": _random_list_cell(draw, _GENRES),
        "studios": _random_list_cell(draw, _STUDIOS),
        "themes": _random_list_cell(draw, _THEMES),
    }
    if steady and draw.random() < 0.7:
        row |= {
            "type": "TV",
            "score": draw.choice(["7", "7.0"]),
            "episodes": draw.choice([None, "?"]),
            "studios": "Hot",
        }
    return row


def _random_stats(draw: random.Random) -> dict:
    return {
        name: _random_number_cell(draw, draw.randint(-1, 40)) for name in STATS_COLUMNS
    }


def _random_feed(draw: random.Random, make_row) -> list[dict]:
    rows = [
        make_row()
        | {
            "fetch_id": fetch_id,
            KEY: draw.choice(
                [HOT_TITLE_ID] * 8 + [None, 900, 950, *draw.sample(range(1, 60), 9)]
            ),
            "fetched_at": draw.choice(
                [
                    None,
                    *[
                        timestamp_at(
                            days=draw.choice([0, 1, 9]), minutes=5 * draw.randint(-6, 6)
                        )
                    ]
                    * 19,
                ]
            ),
            "received_at": timestamp_at(hours=draw.randint(0, 400)),
        }
        for fetch_id in draw.sample(range(-50, 5000), 400)
    ]
    rows += [rows[0]] * 60 + draw.sample(rows, 30)
    draw.shuffle(rows)
    return rows


def _random_delivery(draw: random.Random, delivery_id: int) -> dict:
    def generate_csv(columns: tuple[str, ...], make_row) -> str | None:
        keys = draw.sample([*map(str, range(1, 12)), "x"], draw.randint(0, 8))
        header = draw.sample(
            [KEY, *columns, "extra"], len(columns) + draw.choice([2] * 9 + [1])
        )
        buffer = io.StringIO()
        quoting = draw.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = draw.choice(["\n", "\r\n", "\n\n"])
        writer = csv.DictWriter(
            buffer,
            header,
            extrasaction="ignore",
            quoting=quoting,
            lineterminator=line_ending,
        )
        writer.writeheader()
        writer.writerows(
            make_row(draw) | {KEY: key} for key in keys + keys[: draw.random() < 0.1]
        )
        content = draw.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue()
        return draw.choice(
            [content] * 20
            + [
                content.rstrip("\r\n"),
                content + "5",
                content + '"open',
                content + "," * 30,
                "",
                None,
            ]
        )

    return {
        "delivery_id": delivery_id,
        "received_at": timestamp_at(days=draw.randint(0, 5)),
        "details_csv": generate_csv(DETAIL_COLUMNS, _random_details),
        "stats_csv": generate_csv(STATS_COLUMNS, _random_stats),
    }
