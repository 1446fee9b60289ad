"""The failure alarm over the execution event feed, as one Structured Streaming query.

Events are read in arrival order. A failure counts when its earliest receipt
came at most two minutes after it happened; repeated deliveries of an event
count once. A delivery repeats the event's time. So an id that comes back with a time
in another window is another event, and no id has to be remembered for ever. Three aggregations follow each other, all closed by the watermark,
which every event moves on, not only failures:

1. the earliest receipt of each event, in the 60-second window of its event time;
2. the counted failures of each workflow and window;
3. for each boundary between two windows, the failures before and after it.

A boundary with failures on one side alone is a transition: to ``ALARM`` if they
come after it, to ``OK`` if they come before. It is emitted once the window after it
can no longer change, so a recovery needs no later failure to be noticed.

Every micro-batch stores the boundaries that closed in it in its own folder, so a
replayed batch rewrites exactly its own output. Windows still open when the run
stops stay in the streaming state and are emitted by a later run;
``windows`` and ``transitions`` can add them without emitting them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import monitor
from ledgerflow.sources.streams import BatchFolders, path_exists

BOUNDARY_SCHEMA = T.StructType([
    T.StructField("state_machine", T.StringType()),
    T.StructField("boundary", T.TimestampType()),
    T.StructField("before", T.LongType()),
    T.StructField("after", T.LongType()),
])

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("state_machine", T.StringType()),
    T.StructField("execution_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("cause", T.StringType()),
])


def _shift(time: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + seconds * 1_000_000)


@dataclass
class AlarmStream:
    """Output folder and checkpoint of one failure-alarm stream."""

    spark: SparkSession
    path: str
    period_seconds: int = monitor.PERIOD_SECONDS
    threshold: int = monitor.THRESHOLD
    lateness_seconds: int = monitor.LATENESS_SECONDS

    @property
    def checkpoint(self) -> str:
        return f"{self.path}/checkpoint"

    @property
    def boundaries(self) -> BatchFolders:
        """Closed boundaries with the failures of the windows before and after them."""
        return BatchFolders(self.spark, f"{self.path}/boundaries", BOUNDARY_SCHEMA)

    def _first_receipts(self, events: DataFrame) -> DataFrame:
        first = F.min(F.struct("received_at", "state_machine", "execution_id", "status", "event_time")).alias("first")
        return (events.withWatermark("event_time", f"{self.lateness_seconds} seconds")
                .groupBy(F.window("event_time", f"{self.period_seconds} seconds").alias("period"), "event_id").agg(first))

    def _counted(self, receipts: DataFrame) -> DataFrame:
        return receipts.select("period", "first.*").where(
            (monitor.delay_seconds() <= self.lateness_seconds) & (F.col("status") == "FAILED"))

    def _around_boundaries(self, counts: DataFrame, period: Column) -> DataFrame:
        """Failures of windows (state_machine, period, failures) at the boundaries on either side."""
        pair = F.window(period, f"{2 * self.period_seconds} seconds", f"{self.period_seconds} seconds").alias("pair")
        return (counts.select("state_machine", "failures", F.unix_micros("period.start").alias("start"), pair)
                .groupBy("state_machine", "pair")
                .agg(F.min(F.when(F.col("start") == F.unix_micros("pair.start"), F.col("failures"))).alias("before"),
                     F.max(F.when(F.col("start") != F.unix_micros("pair.start"), F.col("failures"))).alias("after")))

    def _boundary(self, pairs: DataFrame) -> DataFrame:
        return pairs.select("state_machine", _shift(F.col("pair.start"), self.period_seconds).alias("boundary"), "before", "after")

    def run(self, events: DataFrame, trigger: dict | None = None):
        """Process the feed from the checkpoint on (see ``NotesState.run`` for ``trigger``)."""
        period = F.window("period", f"{self.period_seconds} seconds").alias("period")
        counts = self._counted(self._first_receipts(events)).groupBy("state_machine", period).agg(F.count("*").alias("failures"))
        query = (self._boundary(self._around_boundaries(counts, F.col("period"))).writeStream.outputMode("append")
                 .foreachBatch(self.boundaries.write).option("checkpointLocation", self.checkpoint)
                 .trigger(**(trigger or {"availableNow": True})).start())
        if trigger:
            return query
        query.awaitTermination()
        return None

    def _state(self, operator: int) -> DataFrame:
        """What the streaming state of an aggregation holds, the last of the three first."""
        return self.spark.read.format("statestore").option("operatorId", operator).load(self.checkpoint)

    def _open_boundaries(self) -> DataFrame:
        """Boundaries that can still change, as of the events consumed so far."""
        if not path_exists(self.spark, f"{self.checkpoint}/state"):
            return self.spark.createDataFrame([], BOUNDARY_SCHEMA)
        receipts = self._state(2).select(F.col("key.window").alias("period"), F.col("value.min").alias("first"))
        counts = self._counted(receipts).groupBy("state_machine", "period").agg(F.count("*").alias("failures"))
        around = self._around_boundaries(counts, F.col("period.start"))
        closed = self._state(0).select("key.*", F.col("value.min").alias("before"), F.col("value.max").alias("after"))
        both = around.unionByName(closed).groupBy("state_machine", "pair").agg(F.max("before").alias("before"), F.max("after").alias("after"))
        return self._boundary(both)

    def _read(self, with_open: bool) -> DataFrame:
        closed = self.boundaries.read()
        return closed.unionByName(self._open_boundaries()) if with_open else closed

    def windows(self, with_open: bool = False) -> DataFrame:
        """The windows with counted failures: those that are closed, or all of what was consumed."""
        return self._read(with_open).where(F.col("after").isNotNull()).select(
            "state_machine", F.col("boundary").alias("window_start"), _shift(F.col("boundary"), self.period_seconds).alias("window_end"),
            F.col("after").alias("failures"), (F.col("after") > self.threshold).alias("breaching"))

    def transitions(self, with_open: bool = False) -> DataFrame:
        """Changes to ``ALARM`` and ``OK``: those that are final, or all of what was consumed."""
        before, after = (F.coalesce(F.col(side) > self.threshold, F.lit(False)) for side in ("before", "after"))
        return self._read(with_open).where(before != after).select(
            "state_machine", F.col("boundary").alias("transition_time"), F.when(after, "ALARM").otherwise("OK").alias("state"))
