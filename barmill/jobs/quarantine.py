"""Validate archived lines and quarantine invalid ones instead of failing the job."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barmill.jobs.rebuild import LoadError
from barmill.operators.quality import (
    get_rejected_lines,
    validate_lines,
    get_accepted_lines,
)
from barmill.runtime import cached
from barmill.sources import warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QuarantineResult:
    n_accepted: int
    n_quarantined: int


def quarantine_lines(
    lines: DataFrame, accepted_table: str, quarantine_table: str
) -> QuarantineResult:
    """Overwrite one table with the typed valid lines and the other with the raw rejected lines.

    Neither table is published unless their row counts add up to the input count.
    """
    spark = lines.sparkSession
    with cached(validate_lines(lines)) as validated:
        accepted = warehouse.stage(get_accepted_lines(validated), accepted_table)
        quarantined = warehouse.stage(get_rejected_lines(validated), quarantine_table)
        n_lines = validated.count()
    if accepted.n_rows + quarantined.n_rows != n_lines:
        raise LoadError(
            f"{accepted.n_rows} accepted and {quarantined.n_rows} quarantined lines "
            f"do not add up to {n_lines}"
        )
    warehouse.publish(spark, accepted)
    warehouse.publish(spark, quarantined)
    log.info("quarantined %d of %d lines", quarantined.n_rows, n_lines)
    return QuarantineResult(accepted.n_rows, quarantined.n_rows)
