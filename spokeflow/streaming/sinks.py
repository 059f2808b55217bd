"""Sink, trigger and checkpoint helpers for the streaming jobs.

Each job has one folder containing its ``checkpoint`` and ``table``. Restarting with the same folder
resumes from the checkpoint. ``every`` is a trigger interval such as ``"1 minute"``; if it is not
set, the job processes all available data and then stops.
"""

import uuid
from collections import deque
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spokeflow.sources.paths import exists, list_folder, remove_own_folder
from spokeflow.workspace import released_scratch

# Summary versions to retain. A reader has this many batches to finish before its version is deleted.
_VERSIONS_KEPT = 10


def table_path(folder: str) -> str:
    """Return the output table path for the job in ``folder``."""
    return f"{folder}/table"


def read_result(spark: SparkSession, folder: str) -> DataFrame:
    """Read the plain Parquet output table of the job in ``folder``."""
    return spark.read.parquet(table_path(folder))


def build_checkpointed_writer(
    stream: DataFrame, folder: str, every: str | None
) -> DataStreamWriter:
    """Build a stream writer with the job's checkpoint location and trigger."""
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def for_each_batch(
    stream: DataFrame,
    folder: str,
    every: str | None,
    handler: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its id, then delete that batch's scratch data."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with released_scratch(batch_df.sparkSession):
            handler(batch_df, batch_id)

    return (
        build_checkpointed_writer(stream, folder, every)
        .foreachBatch(process_with_cleanup)
        .start()
    )


def start_summary_stream(
    summary: DataFrame, folder: str, every: str | None
) -> StreamingQuery:
    """Write a new version of a small aggregate after each micro-batch, for ``read_summary``.

    The previous version stays readable during a write or after a failed one. Each run deletes only
    its own old versions. There is no watermark, so late data is always counted. State is one row
    per group, with one state store per shuffle partition, as configured when the query first starts.
    """
    version_paths: deque[str] = deque()

    def write_version(batch_df: DataFrame, batch_id: int) -> None:
        version_path = f"{table_path(folder)}/{batch_id:019}-{uuid.uuid4().hex}"
        batch_df.hint("rebalance").write.parquet(version_path)
        version_paths.append(version_path)
        if len(version_paths) > _VERSIONS_KEPT:
            remove_own_folder(batch_df.sparkSession, version_paths.popleft())

    writer = build_checkpointed_writer(summary, folder, every).outputMode("complete")
    return writer.foreachBatch(write_version).start()


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest complete summary version written by the job in ``folder``."""
    base_path = table_path(folder)
    for version in sorted(list_folder(spark, base_path), reverse=True):
        if exists(spark, f"{base_path}/{version}/_SUCCESS"):
            return spark.read.parquet(f"{base_path}/{version}")
    raise FileNotFoundError(f"the job in {folder} has not finished a batch yet")
