"""Fetch the bars requested by the watchlists and write them to the landing folder as a snapshot."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.functions.snapshots import snapshot_name
from barmill.jobs.progress import Milestone, ProgressHook, log_progress
from barmill.operators import ingestion
from barmill.runtime import checkpoint
from barmill.sources.landing import LandingFolder
from barmill.sources.quotes import QuoteSource

log = logging.getLogger(__name__)


class NothingFetchedError(ValueError):
    """Raised when no watchlist entry returns any bars."""


@dataclass(frozen=True)
class LandedSnapshot:
    """Metadata for a landed snapshot. ``skipped`` lists empty or failed entries and any errors."""

    name: str
    location: str
    n_lines: int
    skipped: DataFrame


def land_snapshot(
    watchlists: DataFrame,
    source: QuoteSource,
    run_time: datetime,
    landing: LandingFolder,
    on_progress: ProgressHook = log_progress,
    *,
    period: str | None = None,
) -> LandedSnapshot:
    """Land the raw bars for each entry's lookback period in a snapshot named after the run time.

    Empty or failed entries are skipped and reported. If every entry is skipped, nothing is written
    and ``NothingFetchedError`` is raised. Rerunning with the same run time overwrites only that
    snapshot. A ``period`` such as ``6mo``, ``ytd`` or ``max`` overrides every watchlist's lookback.
    """
    requests = ingestion.build_fetch_requests(watchlists, run_time, period)
    return land_requests(requests, source, run_time, landing, on_progress)


def land_requests(
    requests: DataFrame,
    source: QuoteSource,
    run_time: datetime,
    landing: LandingFolder,
    on_progress: ProgressHook = log_progress,
    *,
    allow_empty: bool = False,
) -> LandedSnapshot:
    """Like :func:`land_snapshot`, but for requests that already specify their date ranges."""
    delivery = source.deliver(requests, run_time)
    outcomes = checkpoint(
        ingestion.estimate_fetch_outcomes(requests, delivery, run_time)
    )

    status = F.col("status")
    n_entries = F.col("n_entries")
    n_expected, n_empty, n_failed = outcomes.agg(
        F.zeroifnull(F.sum(n_entries * F.col("n_rows"))),
        F.zeroifnull(F.sum(F.when(status == "empty", n_entries))),
        F.zeroifnull(F.sum(F.when(status == "failed", n_entries))),
    ).first()
    if n_expected == 0 and not allow_empty:
        raise NothingFetchedError(
            f"no bar fetched: {n_empty} entries empty, {n_failed} failed"
        )
    if n_empty or n_failed:
        log.warning(
            "skipping %d empty and %d failed watchlist entries", n_empty, n_failed
        )

    name = snapshot_name(run_time, landing.prefix)
    lines = ingestion.build_snapshot_lines(requests, delivery, run_time)
    n_lines = landing.write_parts(lines, name, n_expected)
    on_progress(Milestone.PARTS_WRITTEN)
    landing.mark_complete(name)
    on_progress(Milestone.SNAPSHOT_COMPLETE)
    skipped = ingestion.join_entry_outcomes(requests, outcomes.filter(status != "ok"))
    return LandedSnapshot(name, landing.location(name), n_lines, skipped)
