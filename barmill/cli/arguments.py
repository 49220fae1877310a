"""Command-line argument parsing."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Sequence
from datetime import UTC, date, datetime

from barmill.cli import commands
from barmill.functions.snapshots import DEFAULT_PREFIX
from barmill.jobs.rebuild import Layers
from barmill.operators.reports import RECENT_DAYS
from barmill.plans import discover_queries


def parse_args(argv: Sequence[str] | None) -> Namespace:
    """Parse command-line arguments. The result's ``command`` attribute is the handler to run."""
    parser = ArgumentParser(prog="barmill", description="Daily price bars on Spark.")
    parser.add_argument(
        "--traceback", action="store_true", help="show where a failure arose"
    )
    parser.set_defaults(prefix=DEFAULT_PREFIX, lookback=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, *option_groups in (
        (commands.run, _fetch, _period, _prefix, _layers),
        (commands.ingest, _fetch, _period, _prefix, _output),
        (commands.update, _fetch, _layers, _output),
        (commands.extract, _deployments, _output),
        (commands.rebuild, _snapshot, _prefix, _layers),
        (commands.upsert, _snapshot, _prefix, _layers),
        (commands.archive, _archive, _prefix),
        (commands.superseded, _layers),
        (commands.report, _report, _recent_gold, _output),
        (commands.ask, _ask, _recent_gold),
        (commands.stream, _stream),
        (commands.serve, _serve, _arrivals, _recent_gold),
        (commands.query, _query, _output),
    ):
        subparser = subparsers.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)

    options = parser.parse_args(argv)
    if (
        "provider" in options
        and not options.data
        and not (options.tickers and options.provider)
    ):
        parser.error("give --data, or both --tickers and --provider")
    if "deep_dive" in options and options.deep_dive and not options.tickers:
        parser.error("--deep-dive needs tickers")
    return options


def _fetch(parser: ArgumentParser) -> None:
    parser.add_argument("--landing", required=True, help="folder that holds raw/")
    parser.add_argument(
        "--data", help="folder with the watchlists, the quote feed and its outages"
    )
    parser.add_argument(
        "--tickers", help="symbols joined by commas; replaces the watchlists"
    )
    parser.add_argument(
        "--provider", help="module:callable that makes a client; replaces the feed"
    )
    parser.add_argument(
        "--clients", type=int, help="provider clients at once (default: cores)"
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="UTC time that names the snapshot (default: now); repeat it to finish a stopped run",
    )


def _period(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lookback", help="period for --tickers, such as 5d, 3mo or 1y (default)"
    )
    parser.add_argument(
        "--period", help="replaces the lookback of every list; also ytd or max"
    )


def _prefix(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--prefix", default=DEFAULT_PREFIX, help="snapshots' folder in --landing"
    )


def _deployments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "deployments", help="folder with one landing folder per deployment"
    )


def _snapshot(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--landing", help="read the newest CSV snapshot of this folder"
    )
    source_group.add_argument(
        "--data", help="read the newest snapshot of this folder's archive"
    )
    for rule, help_text in commands.OPTIONAL_RULES.items():
        parser.add_argument(_to_cli_flag(rule), action="store_true", help=help_text)


def _layers(parser: ArgumentParser) -> None:
    parser.add_argument("--silver", default=Layers.silver, help="Silver table")
    parser.add_argument("--gold", default=Layers.gold, help="Gold table")


def _recent_gold(parser: ArgumentParser) -> None:
    today = datetime.now(UTC).date()
    parser.add_argument("--gold", default=Layers.gold, help="Gold table")
    parser.add_argument(
        "--as-of", type=date.fromisoformat, default=today, help="default: today"
    )
    parser.add_argument(
        "--days", type=int, default=RECENT_DAYS, help="span of recent days"
    )


def _output(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="write all rows to this new Parquet folder")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )


def _arrivals(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    parser.add_argument(
        "--progress", required=True, help="shared folder for saved progress"
    )
    parser.add_argument(
        "--follow", action="store_true", help="keep waiting for new files"
    )


def _archive(parser: ArgumentParser) -> None:
    parser.add_argument("--landing", required=True, help="folder that holds raw/")
    parser.add_argument("--table", default="bronze_bars", help="archive table")


def _report(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=["summary", "latest", "movers", "recent"])


def _ask(parser: ArgumentParser) -> None:
    parser.add_argument(
        "tickers", nargs="?", help="symbols joined by commas (default: all)"
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument("--question", help="answer this instead of summarizing")
    mode_group.add_argument(
        "--deep-dive", action="store_true", help="analyse each ticker's last days"
    )


def _stream(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in commands.STREAM_JOBS.items():
        help_text = (
            f"{inspect.getdoc(job.build).splitlines()[0]} Reads rows like {job.reads}."
        )
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        _arrivals(subparser)
        for setting in job.settings():
            subparser.add_argument(
                _to_cli_flag(setting.name),
                type=setting.annotation,
                default=setting.default,
                required=setting.default is setting.empty,
            )


def _serve(parser: ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="folder with the watchlists")
    parser.add_argument("--table", default="insights", help="table for the results")


def _query(parser: ArgumentParser) -> None:
    queries = discover_queries()
    parser.add_argument("name", choices=queries, metavar="name")
    parser.add_argument("--data", required=True, help="folder of input tables")
    descriptions = (
        f"  {name}\n      {inspect.getdoc(query)}" for name, query in queries.items()
    )
    parser.epilog = "\n".join(["queries:", *descriptions])


def _to_cli_flag(parameter: str) -> str:
    return "--" + parameter.replace("_", "-")
