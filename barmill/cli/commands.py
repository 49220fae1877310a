"""CLI command handlers. A handler's name and docstring become its subcommand name and help text."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from datetime import datetime
from pkgutil import resolve_name
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from barmill.insights.ad_hoc import Analyst, MarketAnalyst
from barmill.insights.contexts import format_history_tables, build_watchlist_contexts
from barmill.insights.inference import resolve_model
from barmill.insights.routing import build_briefing_lookup
from barmill.jobs import incremental
from barmill.jobs.archiving import archive_snapshots
from barmill.jobs.daily import run_daily, summarize_run
from barmill.jobs.deployments import extract_latest_snapshots_from_folder
from barmill.jobs.ingest import land_snapshot
from barmill.jobs.rebuild import (
    Layers,
    clean_and_report,
    read_recent,
    rebuild_from_lines,
)
from barmill.jobs.top_up import top_up
from barmill.operators import reports
from barmill.plans import inputs, discover_queries
from barmill.runtime import checkpoint, finer_splits
from barmill.sources import warehouse
from barmill.sources.datasets import read_input_stream, read_input
from barmill.sources.landing import LandingFolder
from barmill.sources.quotes import ProviderSource, QuoteSource
from barmill.sources.watchlists import create_single_watchlist
from barmill.streaming.alerts import append_alerts
from barmill.streaming.gold import maintain_metrics
from barmill.streaming.monitors import monitor_demand, monitor_ingestion
from barmill.streaming.quotes import maintain_board
from barmill.streaming.replay import run_available
from barmill.streaming.serving import serve_insights
from barmill.streaming.silver import refresh_from_files, upsert_lines


class StreamJob(NamedTuple):
    """A streaming job and the input table that defines its source schema."""

    build: Callable[..., DataStreamWriter]
    reads: str

    def settings(self) -> list[inspect.Parameter]:
        """Return the job's parameters after the input stream. Each is exposed as a CLI option."""
        return list(inspect.signature(self.build).parameters.values())[1:]


OPTIONAL_RULES = {
    "skip_malformed": "leave out malformed lines instead of failing",
    "lenient_times": "also read bare days and times without a zone, as UTC",
    "drop_negative_volume": "treat negative volume as invalid",
}

STREAM_JOBS = {
    "silver": StreamJob(upsert_lines, "bronze_bars"),
    "snapshots": StreamJob(refresh_from_files, "blob_files"),
    "gold": StreamJob(maintain_metrics, "stored_prices"),
    "board": StreamJob(maintain_board, "bronze_bars"),
    "alerts": StreamJob(append_alerts, "stored_prices"),
    "ingestion": StreamJob(monitor_ingestion, "bronze_bars"),
    "demand": StreamJob(monitor_demand, "insight_requests"),
}


def run(spark: SparkSession, options: Namespace) -> None:
    """Ingest a snapshot, then rebuild Silver and Gold from it."""
    layers = _get_layers(spark, options)
    result = run_daily(
        *_build_fetch_inputs(spark, options), layers, period=options.period
    )
    summarize_run(spark, result, layers).show(truncate=False, vertical=True)


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest a snapshot into the landing folder and show skipped entries."""
    result = land_snapshot(*_build_fetch_inputs(spark, options), period=options.period)
    print(f"{result.n_lines} lines landed at {result.location}")
    _write_or_show(result.skipped, options)


def update(spark: SparkSession, options: Namespace) -> None:
    """Load only new days and restated histories into Silver and Gold, and show failed tickers."""
    _write_or_show(
        top_up(
            *_build_fetch_inputs(spark, options), _get_layers(spark, options)
        ).skipped,
        options,
    )


def extract(spark: SparkSession, options: Namespace) -> None:
    """Read each deployment's latest snapshot and list deployments without one."""
    result = extract_latest_snapshots_from_folder(spark, options.deployments)
    _write_or_show(result.lines, options)
    for (container,) in result.without_snapshot.toLocalIterator():
        print(f"no snapshot in {container}")


def rebuild(spark: SparkSession, options: Namespace) -> None:
    """Rebuild Silver and Gold from the latest snapshot, replacing their contents."""
    layers = _get_layers(spark, options)
    with finer_splits(spark):
        rebuild_from_lines(
            _read_latest_snapshot(spark, options), layers, **_get_rule_flags(options)
        )


def upsert(spark: SparkSession, options: Namespace) -> None:
    """Upsert the latest snapshot into Silver and refresh the affected Gold rows."""
    layers = _get_layers(spark, options)
    with finer_splits(spark):
        incoming_df = clean_and_report(
            _read_latest_snapshot(spark, options),
            checkpoint,
            **_get_rule_flags(options),
        )
    incremental.refresh_gold(incoming_df, layers.silver, layers.gold)
    incremental.upsert_silver(incoming_df, layers.silver)


def archive(spark: SparkSession, options: Namespace) -> None:
    """Copy new snapshots from the landing folder into the archive table."""
    archive_snapshots(spark, _get_landing_folder(spark, options), options.table)


def superseded(spark: SparkSession, options: Namespace) -> None:
    """List the Silver and Gold folders superseded by later loads."""
    layers = _get_layers(spark, options)
    for table in (layers.silver, layers.gold):
        for folder in warehouse.list_superseded_folders(spark, table):
            print(folder)


def report(spark: SparkSession, options: Namespace) -> None:
    """Generate a report from the Gold table."""
    gold_df = _gold(spark, options)
    match options.name:
        case "summary":
            report_df = reports.rank_by_return(reports.peak_summary(gold_df))
        case "latest":
            report_df = reports.rank_by_return(reports.current_summary(gold_df))
        case "movers":
            report_df = reports.rank_by_return(reports.movers(gold_df), "avg_return")
        case "recent":
            report_df = _read_recent_gold(spark, options).orderBy("ticker", "date")
    _write_or_show(report_df, options)


def ask(spark: SparkSession, options: Namespace) -> None:
    """Ask the language model for a summary of some or all tickers, an answer, or deep dives."""
    gold_df = _gold(spark, options)
    model = resolve_model(spark)
    tickers = options.tickers
    analyst = (
        Analyst(gold_df, tickers, model) if tickers else MarketAnalyst(gold_df, model)
    )
    if options.deep_dive:
        for ticker, analysis in analyst.deep_dives(options.as_of, options.days).items():
            print(f"{ticker}: {analysis}")
    elif options.question is not None:
        print(analyst.answer(options.question))
    else:
        print(analyst.summary())


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    job = STREAM_JOBS[options.job]
    stream_df = read_input_stream(spark, options.inbox, job.reads)
    settings = {
        setting.name: getattr(options, setting.name) for setting in job.settings()
    }
    _start(job.build(stream_df, **settings), options)


def serve(spark: SparkSession, options: Namespace) -> None:
    """Serve insight requests streamed from a folder, using Gold data as of startup."""
    gold_df = _gold(spark, options)
    watchlists_df = read_input(spark, options.data, "watchlists")
    lookup_df = build_briefing_lookup(
        build_watchlist_contexts(watchlists_df, reports.peak_summary(gold_df)),
        format_history_tables(_read_recent_gold(spark, options)),
    )
    requests_df = read_input_stream(spark, options.inbox, "insight_requests")
    writer = serve_insights(
        requests_df, checkpoint(lookup_df), options.table, resolve_model(spark)
    )
    _start(writer, options)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    _write_or_show(discover_queries()[options.name](spark, options.data), options)


def _get_landing_folder(spark: SparkSession, options: Namespace) -> LandingFolder:
    return LandingFolder(spark, options.landing, options.prefix)


def _build_fetch_inputs(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, QuoteSource, datetime, LandingFolder]:
    if options.tickers:
        watchlists_df = create_single_watchlist(
            spark, options.tickers, options.lookback
        )
    else:
        watchlists_df = read_input(spark, options.data, "watchlists")
    if options.provider:
        source = ProviderSource(resolve_name(options.provider), options.clients)
    else:
        source = inputs.build_feed_source(spark, options.data)
    return watchlists_df, source, options.run_time, _get_landing_folder(spark, options)


def _read_latest_snapshot(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.data:
        return inputs.read_latest_lines(spark, options.data)
    landing = _get_landing_folder(spark, options)
    return landing.read(landing.newest_name())


def _get_rule_flags(options: Namespace) -> dict[str, bool]:
    return {rule: getattr(options, rule) for rule in OPTIONAL_RULES}


def _get_layers(spark: SparkSession, options: Namespace) -> Layers:
    warehouse.recover_table(spark, options.silver)
    warehouse.recover_table(spark, options.gold)
    return Layers(options.silver, options.gold)


def _gold(spark: SparkSession, options: Namespace) -> DataFrame:
    warehouse.recover_table(spark, options.gold)
    return warehouse.read(spark, options.gold)


def _read_recent_gold(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_recent(spark, options.gold, options.as_of, options.days)


def _start(writer: DataStreamWriter, options: Namespace) -> None:
    if options.follow:
        writer.option("checkpointLocation", options.progress).start().awaitTermination()
    else:
        run_available(writer, options.progress)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)
