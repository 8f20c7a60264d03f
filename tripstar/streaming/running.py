"""Helpers for configuring and running streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tripstar.sources.scratch import own_scratch


def create_foreach_batch_writer(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Create a foreachBatch writer checkpointed under ``folder``. A restart may replay a batch."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with own_scratch(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(
        process_batch_with_cleanup
    )
    return writer.option("checkpointLocation", f"{folder}/progress")


def run_available_now(*writers: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop.

    To run a job continuously, set your own trigger on its writer and start it directly.
    """
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
