"""Refreshing the warehouse from the live arrival stream.

A trigger window closes once the lateness allowance has passed, so that a late event can no longer move
its first arrival. Each micro-batch then runs the refreshes of the windows that closed, in one go
(:func:`oficina.plans.refresh.run_triggers`). Windows that have run are remembered in the warehouse: a
batch that is repeated after a stop runs none of them twice, and batches of any size give the same runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from oficina.plans.refresh import run_triggers
from oficina.streaming.arrivals import WATCHED_PREFIX, WINDOW_SECONDS, arrival_windows
from oficina.streaming.runner import run_available
from oficina.warehouse import Warehouse


def refresh_on_arrival_stream(arrivals: DataFrame, list_objects: Callable[[], DataFrame], warehouse: Warehouse,
                              checkpoint: str, prefix: str = WATCHED_PREFIX, seconds: int = WINDOW_SECONDS,
                              lateness: str = "1 hour", source_prefix: str = "") -> None:
    """Run the refresh of every trigger window that the ``arrivals`` stream closes.

    ``list_objects`` is asked for the landing objects anew in each micro-batch.
    """
    def on_batch(windows: DataFrame, _batch_id: int) -> None:
        run_triggers(list_objects(), windows, warehouse, source_prefix=source_prefix)

    run_available(arrival_windows(arrivals, prefix, seconds, lateness), checkpoint, "append", for_each_batch=on_batch)
