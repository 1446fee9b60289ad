"""Watching the suggestion service for batches that got no successful answer in time.

Batches and answers are two streams, joined on the batch with a time limit. A
batch stays in the streaming state until an answer fits or the watermark, the
slower clock of the two feeds, has passed its deadline. Then it is reported, once.
Every micro-batch stores its reports in its own folder, so a replay repeats none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.sources.streams import BatchFolders, path_exists

#: Seconds within which a batch must be answered.
LIMIT_SECONDS = 120
#: Seconds by which rows of a feed may arrive out of order.
DISORDER_SECONDS = 10

REPORT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("division", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("deadline", T.TimestampType()),
])


@dataclass
class UnansweredStream:
    """Output folder and checkpoint of one watch."""

    spark: SparkSession
    path: str
    limit_seconds: int = LIMIT_SECONDS

    @property
    def reports(self) -> BatchFolders:
        return BatchFolders(self.spark, f"{self.path}/reports", REPORT_SCHEMA)

    def _report(self, batches: DataFrame) -> DataFrame:
        deadline = F.timestamp_micros(F.unix_micros("sent_at") + self.limit_seconds * 1_000_000)
        return batches.select("request_id", "division", "endpoint", "sent_at", deadline.alias("deadline"))

    def run(self, batches: DataFrame, answers: DataFrame, trigger: dict | None = None):
        """Process both feeds from the checkpoint on (see ``NotesState.run`` for ``trigger``)."""
        disorder = f"{DISORDER_SECONDS} seconds"
        sent = batches.select("request_id", "division", "endpoint", "sent_at").withWatermark("sent_at", disorder)
        good = (answers.withWatermark("answered_at", disorder).where("success")
                .select(F.col("request_id").alias("answered_id"), "answered_at"))
        in_time = F.expr(f"answered_id = request_id AND answered_at >= sent_at "
                         f"AND answered_at <= sent_at + INTERVAL {self.limit_seconds} SECONDS")
        query = (self._report(sent.join(good, in_time, "left_outer").where("answered_id IS NULL"))
                 .writeStream.outputMode("append").foreachBatch(self.reports.write)
                 .option("checkpointLocation", f"{self.path}/checkpoint")
                 .trigger(**(trigger or {"availableNow": True})).start())
        if trigger:
            return query
        query.awaitTermination()
        return None

    def _waiting(self) -> DataFrame:
        """Batches in the streaming state that no answer fits yet."""
        if not path_exists(self.spark, f"{self.path}/checkpoint/state"):
            return self.spark.createDataFrame([], REPORT_SCHEMA)
        state = (self.spark.read.format("statestore").option("storeName", "left-keyWithIndexToValue")
                 .load(f"{self.path}/checkpoint"))
        return self._report(state.where("NOT value.matched").select("value.*"))

    def unanswered(self, with_open: bool = False) -> DataFrame:
        """The batches reported so far, or also those whose time hasn't run out."""
        reported = self.reports.read()
        return reported.unionByName(self._waiting()) if with_open else reported
