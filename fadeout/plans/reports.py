"""Log a summary of a job's rejected lines and skipped archives."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fadeout.operators.parsing import MALFORMED, OUT_OF_RANGE
from fadeout.sources.stores import TOO_LARGE, UNAVAILABLE
from fadeout.sources.tarballs import DAMAGED, MISSING, NO_FILE

log = logging.getLogger(__name__)

UNREADABLE_STATUSES = (MISSING, UNAVAILABLE, TOO_LARGE, DAMAGED, NO_FILE)
REJECT_REASONS = (*UNREADABLE_STATUSES, *MALFORMED, OUT_OF_RANGE)


@contextmanager
def logging_reasons(df: DataFrame, path: str, weight: str = "1") -> Iterator[DataFrame]:
    """Count rows by reject ``reason`` as the caller writes them to ``path``, then log the counts."""
    observation = Observation()
    count_exprs = (
        F.expr(f"sum(if(reason = '{reason}', {weight}, 0)) AS {reason}")
        for reason in REJECT_REASONS
    )
    yield df.observe(observation, *count_exprs)
    reject_summaries = [
        f"{count} {'archives' if reason in UNREADABLE_STATUSES else 'lines'} ({reason})"
        for reason, count in observation.get.items()
        if count
    ]
    if reject_summaries:
        log.warning(
            "left out %s; they are listed in %s", ", ".join(reject_summaries), path
        )
