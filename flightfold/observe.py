"""Data-quality counters gathered while a plan runs, through ``DataFrame.observe``.

Observed metrics are computed by the same tasks that produce the rows, so counting rejects
costs no extra pass over the data. :func:`metrics` logs and returns them once the plan has run.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import Column, DataFrame, Observation

log = logging.getLogger(__name__)

_observations: dict[str, Observation] = {}


def observed_counts(df: DataFrame, name: str, metrics: dict[str, Column]) -> DataFrame:
    """Attach named metrics to ``df``; read them later with :func:`metrics`."""
    obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    _observations[name] = obs
    return df.observe(obs, *[c.alias(k) for k, c in metrics.items()])


def metrics(name: str) -> dict | None:
    """The metrics of the last plan registered under ``name``, or None if it has not run.

    The counts arrive just after the action ends, so this waits for them, but only for two seconds.
    """
    obs = _observations.get(name)
    if obs is None:
        return None
    latest = time.monotonic() + 2
    while not obs._jo.future().isCompleted():
        if time.monotonic() > latest:
            return None
        time.sleep(0.01)
    values = obs.get
    log.info("%s: %s", name, values)
    return values
