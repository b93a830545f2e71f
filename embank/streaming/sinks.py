"""Helpers for starting streaming queries and replaying archived tables through them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from embank.session import apply_tuning_defaults
from embank.sources.scratch import scratch_scope


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available data and stops. When restarted
    with the same ``checkpoint``, it resumes where it stopped.
    """

    checkpoint: str
    interval: str | None = None

    def writer(self, stream: DataFrame, mode: str = "append") -> DataStreamWriter:
        """Return a stream writer with the output mode, checkpoint and trigger set. The caller supplies the sink."""
        apply_tuning_defaults(stream.sparkSession)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )

    def start(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Pass each micro-batch to ``handler``, which must be idempotent as a batch may be retried after a failure."""

        def process_batch(batch: DataFrame, _: int) -> None:
            with scratch_scope():
                handler(batch)

        return self.writer(stream, mode).foreachBatch(process_batch).start()


def replay(
    archive: DataFrame,
    publish: Callable[[DataFrame], None],
    start: Callable[[], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay an archive through a stream in arbitrarily ordered batches, running the query to completion after each.

    Rows are assigned to batches by content hash, so each is published once regardless of the input partitioning.
    """
    for batch_index in range(num_batches):
        publish(
            archive.filter(
                pmod(xxhash64(*archive.columns), lit(num_batches)) == batch_index
            )
        )
        start().awaitTermination()
