"""Milestones at which a job has persisted a change, and hooks for tracking them."""

import logging
from collections.abc import Callable
from enum import Enum

log = logging.getLogger(__name__)


class Milestone(Enum):
    PARTS_WRITTEN = "snapshot parts written"
    SNAPSHOT_COMPLETE = "snapshot complete"
    SILVER_PUBLISHED = "Silver published"
    GOLD_PUBLISHED = "Gold published"
    REPLIES_SAVED = "a wave of replies saved"


ProgressHook = Callable[[Milestone], None]


class Stopped(Exception):
    """Raised by a progress hook to stop a job. Rerun the job to complete it."""


def log_progress(milestone: Milestone) -> None:
    log.info("%s", milestone.value)


def stop_at(stop_milestone: Milestone) -> ProgressHook:
    """Return a hook that stops a job at the given milestone, to test failure recovery."""

    def hook(milestone: Milestone) -> None:
        log_progress(milestone)
        if milestone is stop_milestone:
            raise Stopped(milestone.value)

    return hook
