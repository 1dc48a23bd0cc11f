"""Job results and metrics logging."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

_log = logging.getLogger("switchback")


@dataclass(frozen=True)
class JobResult:
    """A job's main output table and its operational metrics."""

    table: DataFrame
    metrics: dict[str, Any]


def report(job: str, table: DataFrame, **metrics: Any) -> JobResult:
    """Log the metrics of a finished job and return them with its output table."""
    _log.info("%s finished: %s", job, metrics)
    return JobResult(table, metrics)
