import csv
import io
import random

from celscope.jobs import deliveries as jobs
from celscope.operators import deliveries
from celscope.rules import MISSING_MARKERS
from celscope.schema import DETAIL_COLUMNS
from celscope.sources.publication import Publication
from tests.support import (
    DETAILS_HEADER,
    STATS_HEADER,
    make_delivery,
    make_df,
    generate_random_texts,
    collect_sorted_rows,
)


def test_reports_first_validation_error_per_file(spark):
    # Synthetic files; the invalid ones are intentionally malformed.
    cases = [
        (None, "absent", None),
        ("", "bad_header", None),
        ("\N{BYTE ORDER MARK}\r\n\n", "bad_header", None),
        (STATS_HEADER.replace("total", "Total"), "bad_header", None),
        (STATS_HEADER.replace(",total", ", total"), "bad_header", None),
        ('title_id\n"1', "malformed", None),
        ("title_id\n1,2", "malformed", None),
        (STATS_HEADER + '\n1,"a""', "malformed", None),
        (STATS_HEADER + "\n1\n1,,,,,,,", "malformed", None),
        (STATS_HEADER + '\n1\n"01"', "repeated_key", 2),
        (STATS_HEADER + "\n-1\n 2", "repeated_key", 2),
        (STATS_HEADER + f'\n{"9" * 19}\n""', "repeated_key", 2),
        (STATS_HEADER, None, 0),
        (STATS_HEADER.replace("on_hold,", "") + "\n1", None, 1),
        ("\N{BYTE ORDER MARK}\n" + STATS_HEADER + "\r\n\r\n1\r\n\n \n", None, 2),
        (STATS_HEADER + '\n1,5" disc,x\n2, "a,b\n3,"x\n\n3"', None, 3),
        (STATS_HEADER + ",title_id\n1,,,,,,,9\n2,,,,,,,9", None, 2),
    ]
    rows = [
        make_delivery(delivery_id) | {"stats_csv": text}
        for delivery_id, (text, *_) in enumerate(cases)
    ]
    summary_df = deliveries.summarize_validation(
        deliveries.validate_deliveries(make_df(spark, "csv_deliveries", rows))
    )
    assert collect_sorted_rows(summary_df) == [
        (delivery_id, None, error, 0, record_count, error is None)
        for delivery_id, (_, error, record_count) in enumerate(cases)
    ]


def test_validation_matches_python_csv_reader_on_random_text(spark):
    def validate_with_csv_reader(body):
        # An unterminated quote consumes the trailing "end" sentinel line.
        *records, last_record = filter(
            None, csv.reader(io.StringIO(body + "\nend", newline=""))
        )
        if last_record != ["end"] or any(len(record) > 7 for record in records):
            return "malformed", None
        keys = {record[0] if record[0].isdigit() else None for record in records}
        return "repeated_key" if len(keys) < len(records) else None, len(records)

    bodies = generate_random_texts(
        3000,
        ["1", "2", " ", ",", ",,,", ',"', '",', '"\n', ',""', "\n", "\r\n"],
        longest=12,
    )
    deliveries_df = make_df(
        spark,
        "csv_deliveries",
        (
            make_delivery(delivery_id, stats=[body])
            for delivery_id, body in enumerate(bodies)
        ),
    )
    actual = collect_sorted_rows(
        deliveries.validate_deliveries(deliveries_df),
        "delivery_id",
        "stats_problem",
        "stats_records",
    )
    assert actual == [
        (delivery_id, *validate_with_csv_reader(body))
        for delivery_id, body in enumerate(bodies)
    ]


def test_records_round_trip_with_any_column_order_quoting_and_line_ending(spark):
    rng = random.Random(1)
    rows, expected = [], []
    for delivery_id in range(40):
        records = [
            {"title_id": key}
            | {
                name: "".join(
                    rng.choices(
                        ["N", "A", ",", '"', "\\", " ", "\n", "\r\n", "é"],
                        k=rng.randint(0, 4),
                    )
                )
                for name in DETAIL_COLUMNS
            }
            for key in range(rng.choice([0, 3, 400]))
        ]
        buffer = io.StringIO()
        header = rng.sample(["title_id", "extra", *DETAIL_COLUMNS], 17)
        writer = csv.DictWriter(
            buffer,
            header,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator=rng.choice(["\n", "\r\n"]),
        )
        writer.writeheader()
        writer.writerows(records)
        rows.append(make_delivery(delivery_id) | {"details_csv": buffer.getvalue()})
        expected += [
            (
                delivery_id,
                record_no,
                *(
                    None if value in MISSING_MARKERS else value
                    for value in record.values()
                ),
            )
            for record_no, record in enumerate(records, start=1)
        ]
    records_df = deliveries.read_records(
        deliveries.validate_deliveries(make_df(spark, "csv_deliveries", rows)),
        "details",
    )
    assert collect_sorted_rows(records_df.drop("received_at")) == expected


def test_landing_keeps_duplicates_and_reports_unreadable_files(spark, output):
    rows = [
        make_delivery(1, ["5,A", "5,A"]) | {"stats_csv": None},
        make_delivery(2, ['6,"open']),
        make_delivery(3) | {"details_csv": None},
    ]
    landed_df = jobs.land_details(make_df(spark, "csv_deliveries", rows), output)
    assert collect_sorted_rows(
        landed_df, "delivery_id", "record_no", "title_id", "title", "type"
    ) == [(1, 1, 5, "A", None), (1, 2, 5, "A", None)]
    unreadable_df = jobs.read_latest_run_rows(
        Publication(spark, output), jobs.UNREADABLE
    )
    assert collect_sorted_rows(unreadable_df, "delivery_id", "reason") == [
        (2, "malformed"),
        (3, "absent"),
    ]


def test_reloading_a_delivery_replaces_its_rows(spark, output):
    def load_and_collect(*rows):
        loaded_df = jobs.load_deliveries(make_df(spark, "csv_deliveries", rows), output)
        quarantine_df = jobs.read_latest_run_rows(
            Publication(spark, output), jobs.QUARANTINE
        )
        return collect_sorted_rows(
            loaded_df, "delivery_id", "title_id", "title", "has_stats"
        ), collect_sorted_rows(
            quarantine_df, "delivery_id", "details_problem", "details_csv"
        )

    initial_batch = [
        make_delivery(1, ["5,A", "6,B"], ["5", "9"]),
        make_delivery(2, ["5,C", "5,C"]),
        make_delivery(3, ["x,D"], ["y"]),
        make_delivery(4, ["5,E"]),
    ]
    assert load_and_collect(*initial_batch) == (
        [
            (1, 5, "A", True),
            (1, 6, "B", False),
            (3, None, "D", True),
            (4, 5, "E", False),
        ],
        [(2, "repeated_key", DETAILS_HEADER + "\n5,C\n5,C")],
    )
    assert load_and_collect(
        make_delivery(1, ["6,New"]),
        make_delivery(2, ["5,Mended"]),
        make_delivery(4) | {"details_csv": None},
    ) == (
        [(1, 6, "New", False), (2, 5, "Mended", False), (3, None, "D", True)],
        [(4, "absent", None)],
    )
