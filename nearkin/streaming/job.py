"""Base class for all streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nearkin.workspace import materialize, scratch_scope

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output tables under ``folder``.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Table writes are idempotent
    per batch ID, which gives exactly-once output. No job sets a watermark, so late rows are always processed
    and state is never evicted. State is stored on disk in RocksDB unless the session configures another provider.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query, including stateful ones."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger_interval``, process the available input and stop."""
        self.spark.conf.set(
            STATE_STORE_PROVIDER_KEY,
            self.spark.conf.get(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER),
        )
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._hand_over)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _hand_over(self, batch_df: DataFrame, batch_id: int) -> None:
        """Evaluate the micro-batch exactly once, as stateful operators require, and write it in the job's session.

        The job's session is used because the stream's session has adaptive query execution disabled.
        """
        with scratch_scope(self.spark):
            self.store(materialize(batch_df, self.spark), batch_id)
