"""Base class for streaming jobs, with checkpointing, keyed state and replayable micro-batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from freightstar.rules import DEFAULT_RULES, Rules
from freightstar.session import session_defaults
from freightstar.sources.scratch import temporary_table

# Late data is never dropped, so there is no watermark and state grows with the number of keys.
# RocksDB keeps that state on disk instead of on the heap and checkpoints only each batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one shared ``folder``.

    A job has two phases. ``changes`` runs in the streaming query and may use keyed state to reduce
    the input. Each resulting micro-batch is materialized and passed to ``apply``, which runs the
    joins and writes as a regular batch job. There, unlike in a stateful stream, adaptive query
    execution can choose broadcast joins and split skewed partitions.

    A job restarted on the same folder resumes from its checkpoint.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.rules = rules

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the streaming DataFrame of changes to apply."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. The same batch is replayed after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger every ``interval`` (e.g. ``1 minute``), or process available data and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Evaluating the batch commits state, so it must be evaluated once and in full.
            with temporary_table(self.spark, batch_df) as materialized_df:
                self.apply(materialized_df, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with session_defaults(self.spark, _STATE_STORE_CONF):
            return (
                self.changes()
                .writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.folder}/progress")
                .trigger(**trigger)
                .foreachBatch(process_batch)
                .start()
            )

    def catch_up(self) -> None:
        """Process all available data, blocking until the query stops."""
        self.start().awaitTermination()
