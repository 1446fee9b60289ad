"""Execution events without redeliveries, appended as they land."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import monitor
from ledgerflow.sources.streams import BatchFolders
from ledgerflow.streaming.alarms import EVENT_SCHEMA


@dataclass
class EventStream:
    """Output folder and checkpoint of the stream of first receipts.

    An event is stored with the first batch that brings it, by its earliest
    receipt there. Later batches, also after a restart, skip its id.
    """

    spark: SparkSession
    path: str

    @property
    def events(self) -> BatchFolders:
        return BatchFolders(self.spark, f"{self.path}/events", EVENT_SCHEMA)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        stored = self.events.read(batch_id - 1).select("event_id")
        self.events.write(monitor.distinct_events(batch.join(stored, "event_id", "left_anti")), batch_id)

    def run(self, feed: DataFrame) -> None:
        """Consume all available events, then stop; the next run resumes from the checkpoint."""
        (feed.writeStream.foreachBatch(self.process_batch)
         .option("checkpointLocation", f"{self.path}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
