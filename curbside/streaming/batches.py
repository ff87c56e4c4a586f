"""Read incoming files as a stream and apply each micro-batch to tables exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from curbside.sources.schemas import SCHEMAS
from curbside.sources.tables import Table, Warehouse

FILES_PER_BATCH = 1000
# Retain files superseded by compaction for this many versions so in-flight readers can finish.
KEEP_VERSIONS = 100


def read_file_stream(
    spark: SparkSession,
    folder: str,
    source: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder using the source's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[source]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a foreachBatch query. `process_batch` must skip tables for which `has_batch` is true.

    The query checkpoints to the warehouse under `checkpoint_name` and resumes there on restart.
    With a `trigger_interval`, such as '1 minute', it runs until stopped. Otherwise it processes
    all available data and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.option(
            "checkpointLocation", warehouse.path(f"stream_progress/{checkpoint_name}")
        )
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def stream_table(warehouse: Warehouse, name: str) -> Table:
    """Return a streaming sink table that expires superseded files after `KEEP_VERSIONS` commits."""
    return warehouse.table(name, keep_versions=KEEP_VERSIONS)


def has_batch(table: Table, batch_id: int) -> bool:
    """Return whether the batch is already committed. Spark may replay the last batch on restart."""
    last_batch_id = table.progress()
    return last_batch_id is not None and last_batch_id >= batch_id
