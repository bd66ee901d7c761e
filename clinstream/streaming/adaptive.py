"""Bus intake that sets its own limit by how long its micro-batches take."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from clinstream.sources import storage
from clinstream.streaming.ingest import FeedIngest

LOG_SCHEMA = "batch_id bigint, max_records bigint, n_records bigint, seconds double"
#: A trigger that fires at once and then never again, so that each start of the query runs one micro-batch.
ONE_BATCH = "36500 days"


@dataclass(frozen=True)
class IntakeLimit:
    """How many records the next micro-batch may read, in whole ``step``s."""

    target_seconds: float = 15.0
    step: int = 100
    most_growth: float = 4.0

    def after(self, limit: int, seconds: float) -> int:
        """Aim at three quarters of the target; a change is at least one step."""
        if self.target_seconds / 2 <= seconds <= self.target_seconds:
            return limit
        fitting = int(limit * min(self.most_growth, 0.75 * self.target_seconds / max(seconds, 1e-3)) // self.step * self.step)
        if seconds > self.target_seconds:
            return max(self.step, min(limit - self.step, fitting))
        return max(limit + self.step, fitting)


def drain_adaptively(ingest: FeedIngest, open_stream: Callable[[int], DataFrame], checkpoint: str,
                     control: IntakeLimit = IntakeLimit()) -> DataFrame:
    """Ingest all waiting records, each micro-batch under a limit that follows from the ones before.

    ``open_stream`` gives the stream of records with at most so many per micro-batch (for Kafka:
    ``maxOffsetsPerTrigger``).  Spark fixes that bound when a query starts, so each micro-batch is a
    start of the same query; its checkpoint carries the progress on.  After a stop or failure, call this again with
    the same folders: the limit goes on from the log, and a repeated micro-batch replaces its first try.
    Returns the log: one row per micro-batch.
    """
    log = {r["batch_id"]: r for r in read_intake_log(ingest).collect()}
    while True:
        last = log[max(log)] if log else None
        limit = control.after(last["max_records"], last["seconds"]) if last else control.step
        if not _run_one_batch(ingest, open_stream(limit), checkpoint, limit, log):
            return read_intake_log(ingest)


def read_intake_log(ingest: FeedIngest) -> DataFrame:
    path = _log_dir(ingest)
    if not storage.exists(ingest.spark, path):
        return ingest.spark.createDataFrame([], LOG_SCHEMA)
    return ingest.spark.read.schema(LOG_SCHEMA).parquet(path).select("batch_id", "max_records", "n_records", "seconds")


def _log_dir(ingest: FeedIngest) -> str:
    return f"{ingest.root}/intake_log"


def _run_one_batch(ingest: FeedIngest, stream: DataFrame, checkpoint: str, limit: int, log: dict) -> bool:
    """Run the next micro-batch to its commit; False if no records were waiting."""
    ran = []

    def process(batch: DataFrame, batch_id: int) -> None:
        begun = time.monotonic()
        n_records = ingest.process_batch(batch, batch_id)
        # A micro-batch repeated after a failure reads what its first try read, under that limit.
        allowed = log[batch_id]["max_records"] if batch_id in log else limit
        row = {"batch_id": batch_id, "max_records": allowed, "n_records": n_records, "seconds": time.monotonic() - begun}
        (ingest.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1)
         .write.mode("overwrite").parquet(f"{_log_dir(ingest)}/batch={batch_id}"))
        log[batch_id] = row
        ran.append(batch_id)

    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(processingTime=ONE_BATCH).start())
    try:
        while query.isActive and query.lastProgress is None:  # reported once the micro-batch is committed
            time.sleep(0.05)
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    finally:
        query.stop()
    return bool(ran)
