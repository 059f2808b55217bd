"""Utilities for intermediate storage, partitioning and concurrent Spark actions.

Data that must survive executor loss is written to the shared folder set by
``spark.checkpoint.dir``. Only data created inside ``released_scratch`` is cleaned up, so configure
a retention policy for that folder.
"""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeflow.sources.paths import remove_own_folder

# Small row groups let multiple tasks read the output of one skewed task in parallel.
_ROW_GROUP_BYTES = 8 * 1024**2

# Folders created so far in the current ``released_scratch`` context.
_scratch_paths: ContextVar[list[str]] = ContextVar("scratch")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting it as the checkpoint directory if unset.

    Only local mode may leave the folder unconfigured; it falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokeflow-"))
        folder = sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage, preserving partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (tracked_paths := _scratch_paths.get(None)) is not None:
        tracked_paths.append(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed_df


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, for large results that need columnar reads."""
    spark = rows.sparkSession
    folder = new_scratch_path(spark, prefix)
    _scratch_paths.get([]).append(folder)
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def released_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete this thread's ``checkpoint`` and ``materialize`` output from the block."""
    tracked_paths: list[str] = []
    token = _scratch_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for folder in tracked_paths:
            remove_own_folder(spark, folder)


def with_fixed_partitions(rows: DataFrame) -> DataFrame:
    """Plan a scan once, so that every later pass sees the same rows in the same partitions.

    Spark otherwise recomputes file splits for each query, based on the current cluster size.
    Nothing is materialized, and all rows stay in the JVM.
    """
    spark, jdf = rows.sparkSession, rows._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local records, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for an iterative computation and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def is_underpartitioned(rows: DataFrame) -> bool:
    """Return whether a scan or checkpoint has too few partitions to use half of the cores."""
    return (
        2 * rows.rdd.getNumPartitions()
        < rows.sparkSession.sparkContext.defaultParallelism
    )


def get_shuffle_partition_count(rows: DataFrame) -> int:
    """A partition for each core or input partition, up to ``spark.sql.shuffle.partitions``."""
    spark = rows.sparkSession
    n_partitions = max(
        rows.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    return min(n_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_round_robin(rows: DataFrame) -> DataFrame:
    """Repartition round-robin across all cores, so that even identical rows are distributed."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def with_bounded_partitions(rows: DataFrame, max_rows: int) -> DataFrame:
    """Repartition to a multiple of the core count if any partition exceeds ``max_rows``."""
    partition_sizes = (
        rows.select(spark_partition_id().alias("part")).groupBy("part").count()
    )
    n_rows, largest_partition_size = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    if not n_rows or largest_partition_size <= max_rows:
        return rows
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n_cores * math.ceil(n_rows / (n_cores * max_rows)))


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
