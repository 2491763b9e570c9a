"""Start fault-tolerant streaming queries and backfill them from stored tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wellgrid import storage
from wellgrid.sources.outputs import OutputFolder
from wellgrid.sources.snapshots import Snapshot

# Keyword arguments for ``DataStreamWriter.trigger``.
Trigger = Mapping[str, object]
# Process all available data, then stop.
AVAILABLE_NOW: Trigger = {"availableNow": True}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that arrive in a folder as a stream."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(str(folder))


def create_checkpointed_writer(
    stream_df: DataFrame, output: OutputFolder, trigger: Trigger
) -> DataStreamWriter:
    """Create a stream writer that checkpoints to the output folder and resumes from there."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", output.path_of("progress")
    )
    return writer.trigger(**trigger)


def start_snapshot_stream(
    stream_df: DataFrame,
    output: OutputFolder,
    update_snapshot: Callable[[Snapshot, DataFrame], None],
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that calls ``update_snapshot`` per micro-batch and commits each exactly once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = Snapshot.latest(output)
        input_name = f"batch {batch_id}"
        if snapshot.includes(input_name):
            # The query stopped between our commit and Spark's. Stateful operators still need the rows.
            batch_df.write.format("noop").mode("append").save()
            return
        update_snapshot(snapshot, batch_df)
        snapshot.commit([input_name])

    return (
        create_checkpointed_writer(stream_df, output, trigger)
        .foreachBatch(process_batch)
        .start()
    )


def backfill_stream(
    source_df: DataFrame,
    group_keys: Sequence[str],
    start_query: Callable[[DataFrame], StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Backfill a stream by replaying all rows of a stored table in ``num_chunks`` chunks.

    Rows with the same ``group_keys`` go into the same chunk. The query processes each chunk and
    stops, then restarts from its checkpoint for the next.
    """
    spark = source_df.sparkSession
    staging_path = storage.new_scratch_path(spark, "arrivals")
    chunk_column = F.pmod(F.xxhash64(*group_keys), F.lit(num_chunks))
    for chunk_id in range(num_chunks):
        source_df.filter(chunk_column == chunk_id).write.mode("append").parquet(
            staging_path
        )
        start_query(
            read_parquet_stream(spark, staging_path, source_df.schema)
        ).awaitTermination()
