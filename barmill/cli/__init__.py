"""Command-line interface: ``python -m barmill <command>``."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from barmill.cli.arguments import parse_args

log = logging.getLogger("barmill")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    options = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(SparkSession.builder.appName("barmill").getOrCreate(), options)
    except Exception as error:
        log.error("%s", error, exc_info=options.traceback)
        return 1
    return 0
