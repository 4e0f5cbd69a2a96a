"""Command-line interface: ``python -m celscope <command>``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from celscope import rules
from celscope.errors import InputError
from celscope.jobs import reports
from celscope.jobs.catalog import load_catalog, read_catalog
from celscope.operators.selection import Filters
from celscope.plans.index import get_all_queries
from celscope.session import get_session
from celscope.sources.publication import publish_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("celscope").setLevel(logging.INFO)
    try:
        args.run(args)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _list_command(_args: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in get_all_queries().items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _query_command(args: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder and show its first rows."""
    query = get_all_queries()[args.name]
    query_params = inspect.signature(query).parameters
    filters = _filters_from_args(args)
    options = {"filters": None if filters == Filters() else filters}
    options |= {"top_n": args.top_n, "column": args.column, "pattern": args.search}
    query_kwargs = {name: value for name, value in options.items() if value is not None}
    if unsupported := [name for name in query_kwargs if name not in query_params]:
        raise InputError(f"{args.name} takes no {' or '.join(unsupported)}")
    if "output" in query_params:
        query_kwargs["output"] = args.output
    result_df = query(get_session(), args.data_dir, **query_kwargs)
    if args.output and "output" not in query_params:
        result_df = publish_table(result_df, args.output, args.name)
    result_df.show(args.rows, truncate=40)


def _load_command(args: argparse.Namespace) -> None:
    """Load details.csv and stats.csv, and publish the enriched catalogue."""
    catalog = load_catalog(
        get_session(), args.input_dir, args.output, multiline=not args.single_line
    )
    print(f"Published {catalog.count()} titles at {args.output}")


def _exploration_command(args: argparse.Namespace) -> None:
    """Publish the headline figures, breakdowns, rankings and yearly trend of a selection."""
    catalog = read_catalog(get_session(), args.catalog)
    _print_report_summary(
        reports.exploration_report(
            catalog, args.output, _filters_from_args(args), args.top_n
        ),
        args.output,
    )


def _statistics_command(args: argparse.Namespace) -> None:
    """Publish the shape, missing values, distributions, scaling check and correlations of a selection."""
    catalog = read_catalog(get_session(), args.catalog)
    _print_report_summary(
        reports.statistics_report(
            catalog, args.output, _filters_from_args(args), args.scaling_feature
        ),
        args.output,
    )


def _export_command(args: argparse.Namespace) -> None:
    """Publish all selected titles that match a search, with the chosen columns."""
    catalog = read_catalog(get_session(), args.catalog)
    exported_df = reports.export_titles(
        catalog, args.output, _filters_from_args(args), args.search, args.columns
    )
    print(f"Exported {exported_df.count()} titles to {args.output}")


def _print_report_summary(report: reports.Report, output: str) -> None:
    print(f"Published {report.rows.count()} report rows at {output}")


def _filters_from_args(args: argparse.Namespace) -> Filters:
    settings = {field.name: getattr(args, field.name) for field in fields(Filters)}
    return Filters(**settings | {"selected_genres": tuple(args.selected_genres)})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="celscope", description="Catalogue and audience analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=list(parents),
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", _list_command)

    query_parser = add_command("query", _query_command, _build_filter_parser())
    query_parser.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "data_dir", help="the folder that holds the Parquet tables"
    )
    query_parser.add_argument(
        "--output",
        help="where to publish; jobs that keep state continue from what is there",
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    query_parser.add_argument("--top-n", type=int, help="the length of a ranking")
    query_parser.add_argument(
        "--column", help="the measure of a histogram or box summary"
    )
    query_parser.add_argument(
        "--search", help="the regular expression of a title search"
    )

    load_parser = add_command("load", _load_command)
    load_parser.add_argument(
        "input_dir", help="the folder that holds details.csv and stats.csv"
    )
    load_parser.add_argument("output", help="where to publish the catalogue")
    load_parser.add_argument(
        "--single-line", action="store_true", help="reject cells that hold a line break"
    )

    selection_parser = _build_selection_parser()
    exploration_parser = add_command(
        "exploration", _exploration_command, selection_parser
    )
    exploration_parser.add_argument(
        "--top-n", type=int, default=rules.TOP_N, help="the length of the rankings"
    )
    statistics_parser = add_command("statistics", _statistics_command, selection_parser)
    statistics_parser.add_argument(
        "--scaling-feature", choices=rules.SCALING_FEATURES, default="score"
    )
    export_parser = add_command("export", _export_command, selection_parser)
    export_parser.add_argument(
        "--search", default="", help="a regular expression; case is ignored"
    )
    export_parser.add_argument(
        "--columns",
        nargs="*",
        default=rules.EXPLORER_COLUMNS,
        help="give none for all columns",
    )
    return parser


def _build_selection_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False, parents=[_build_filter_parser()])
    parser.add_argument("catalog", help="where the catalogue was published")
    parser.add_argument("output", help="where to publish the result")
    return parser


def _build_filter_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    filter_group = parser.add_argument_group(
        "filters", "Ranges include their ends and default to the catalogue's own."
    )
    for bound in ("lo", "hi"):
        filter_group.add_argument(f"--score-{bound}", type=float)
        filter_group.add_argument(f"--year-{bound}", type=int)
    filter_group.add_argument("--include-unscored", action="store_true")
    filter_group.add_argument("--include-unknown-year", action="store_true")
    filter_group.add_argument(
        "--type", dest="selected_type", default=rules.ALL_TYPES, help="the exact type"
    )
    filter_group.add_argument(
        "--genre",
        dest="selected_genres",
        action="append",
        default=[],
        help="may be repeated",
    )
    return parser
