"""The rating log as a stream of files landing in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlog.sources.schemas import RAW_SCHEMAS


def rating_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw rating rows from Parquet files landing in ``landing``.

    The file source takes files oldest first and records each processed file
    in the checkpoint, so a restarted query resumes after the last committed
    micro-batch.
    """
    return (
        spark.readStream.schema(RAW_SCHEMAS["ratings"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )


def run_to_end(writer, checkpoint: str):
    """Start a stream writer on all data available now and wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
