"""Hospital stays kept current from the message bus.

The stream stores admissions and discharges, not stays: an event that comes late or twice then changes
exactly what it should.  Reading pairs the stored events, so a stay shows
from its admission on, and its discharge follows or is corrected as more events arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clinstream.operators import care
from clinstream.operators import feed as feed_ops
from clinstream.sources.keyed_table import KeyedTable


class StayBoard:
    """Admissions and discharges stored under ``root``, and the stays they make up."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 100):
        self.root, self.compact_every = root, compact_every
        columns = list(care.STAY_EVENT)
        schema = T.StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in care.STAY_EVENT.items()))
        self.events = KeyedTable(spark, f"{root}/events", columns, ["at"], columns, schema)

    def process_batch(self, records: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's events; undecodable records are passed over, and a repeated batch changes nothing."""
        docs = feed_ops.accepted(feed_ops.classify_records(records))
        first = lambda name: F.get(F.filter("segments", lambda s: s["_id"] == name), F.lit(0))["Val"]
        self.events.write_batch(care.stay_events(docs, first("MSH"), first("PID"), first("EVN")), batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.events.compact()

    def start(self, feed: DataFrame, available_now: bool = False, trigger: str = "15 seconds") -> StreamingQuery:
        """Follow a stream of bus records; a restart goes on where the last run stopped."""
        writer = feed.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", f"{self.root}/checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()

    def read(self) -> DataFrame:
        """One row per admission so far: mrn, facility, admitted_at, discharged_at and stay_minutes."""
        return care.stays(self.events.read())
