"""Loading landing files continuously.

The landing store is read as a stream of objects; each micro-batch is loaded like a batch load
(:func:`oficina.plans.ingest.ingest_landing_files`) with the batch's processing time as the run
time. The stream's checkpoint records which objects were handed to a batch, and the archive
ledger records which were loaded, so a restarted stream neither loses nor repeats a file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from oficina.plans import ingest
from oficina.streaming.runner import run_available
from oficina.warehouse import Warehouse


def ingest_stream(objects: DataFrame, warehouse: Warehouse, checkpoint: str,
                  date_patterns=(), source_prefix: str = "") -> None:
    def load(batch: DataFrame, _batch_id: int) -> None:
        run_ts = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        ingest.ingest_landing_files(batch, warehouse, run_ts, date_patterns,
                                    source_prefix=source_prefix)

    run_available(objects, checkpoint, "append", for_each_batch=load)
