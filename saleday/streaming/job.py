"""Checkpointing and idempotent micro-batch writes shared by all streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from saleday.sources.folders import Folder
from saleday.sources.scratch import materialize, scratch_scope
from saleday.sources.stored import BatchId, BucketedTable
from saleday.sources.tables import Tables


class StreamJob(ABC):
    """Incrementally writes a stream to tables under `out_dir`, which also holds the checkpoint.

    On restart, Spark replays the unfinished micro-batch with the same ID, and each table skips IDs
    it has already committed. Restarting on the same directory neither loses nor duplicates data.
    """

    # The input table being streamed, and its source format.
    source_table = "order_item_fact"
    source_format = "parquet"

    # Whether `prepare` aggregates. If so, `apply` receives the groups updated by each micro-batch.
    is_stateful = False

    def __init__(self, tables: Tables, out_dir: str):
        self.tables = tables
        self.spark = tables.spark
        self._folder = Folder(self.spark, out_dir)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming plan. Only filters and projections here are pushed to the source."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Write one micro-batch of the prepared stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the cumulative result of all micro-batches processed so far."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or `availableNow` if None."""
        if self._folder.count("*/commits") and not self._folder.has("checkpoint"):
            # Batch IDs would restart at 0, and the tables would skip new batches as replays.
            raise RuntimeError(
                f"{self._folder.path} holds tables but has lost its checkpoint"
            )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update" if self.is_stateful else "append")
            .option("checkpointLocation", f"{self._folder.path}/checkpoint")
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_number: int) -> None:
        with scratch_scope():
            # Evaluating the batch updates the state store, so it must be evaluated exactly
            # once, even if the tables have already committed it.
            self.apply(
                materialize(batch_df) if self.is_stateful else batch_df,
                BatchId("stream", batch_number),
            )


def upsert_aggregates(
    table: BucketedTable,
    partial_aggs_df: DataFrame,
    group_cols: Sequence[str],
    agg_exprs: Sequence[Column],
    batch_id: BatchId,
) -> None:
    """Merge a batch's partial aggregates with those stored for the same keys, then upsert them."""
    if table.holds(batch_id):
        return
    partial_aggs_df = materialize(partial_aggs_df)
    combined_df = (
        table.rows_of(partial_aggs_df)
        .select(partial_aggs_df.columns)
        .union(partial_aggs_df)
    )
    table.upsert(
        combined_df.groupBy(*group_cols).agg(*agg_exprs), partial_aggs_df, batch_id
    )
