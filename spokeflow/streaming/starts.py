"""Predict trip durations from a stream of start events, with one prediction per trip."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, shiftright
from pyspark.sql.streaming import StreamingQuery

from spokeflow.ml.scoring import PREDICTIONS_SCHEMA, score_starts
from spokeflow.operators.lookup import Lookup
from spokeflow.sources.deliveries import generate_load_id
from spokeflow.sources.paths import exists
from spokeflow.sources.tables import read_or_empty
from spokeflow.streaming.sinks import for_each_batch, table_path
from spokeflow.workspace import create_small_dataframe

# The table is partitioned by blocks of consecutive ids. Block numbers wrap around to bound the
# number of block partitions for any id range. Neither value may change while a table is in use.
_BLOCK_BITS, _N_BLOCKS = 14, 4096

_SCHEMA = f"{PREDICTIONS_SCHEMA}, block bigint, load string"


def start_prediction_stream(
    starts: DataFrame,
    stations: DataFrame,
    model_path: str,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score incoming start events with a saved model, writing one row per ``start_id``."""
    model = PipelineModel.load(model_path)

    def score_batch(batch_df: DataFrame, _batch_id: int) -> None:
        insert_new_predictions(model, batch_df, stations, folder)

    return for_each_batch(starts, folder, every, score_batch)


def insert_new_predictions(
    model: PipelineModel, starts: DataFrame, stations: DataFrame, folder: str
) -> None:
    """Insert predictions for new start events, skipping any ``start_id`` already in the table.

    Duplicates can arrive arbitrarily late, so no watermark could bound the deduplication state.
    Each batch instead deduplicates against the table, reading only the id blocks it touches. Each
    attempt writes its own partition within a block, so a replay inserts only the missing rows.
    """
    batch_lookup = Lookup(starts.distinct(), ["start_id"])
    existing_predictions = read_predictions_in_blocks(batch_lookup.table, folder)
    duplicate_ids = batch_lookup.attach(
        existing_predictions.select("start_id"), "left_semi"
    )
    new_starts = batch_lookup.table.join(duplicate_ids, "start_id", "left_anti")
    partition_columns = {"block": _partition_block(), "load": lit(generate_load_id())}
    predictions = (
        score_starts(model, new_starts, stations)
        .withColumns(partition_columns)
        .hint("rebalance", "block")
    )
    # The partitions are new, so nothing is overwritten. Dynamic overwrite uses its own staging
    # folder, whereas append would also commit files that a failed attempt left in the shared one.
    writer = predictions.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(*partition_columns).parquet(table_path(folder))


def read_predictions_in_blocks(starts: DataFrame, folder: str) -> DataFrame:
    """Read predictions from the block partitions of ``starts``, without listing any others."""
    spark = starts.sparkSession
    base_path = table_path(folder)
    blocks = starts.select(_partition_block()).distinct().collect()
    block_paths = [f"{base_path}/block={block}" for (block,) in blocks]
    reader = spark.read.schema(_SCHEMA).option("basePath", base_path)
    existing_paths = [path for path in block_paths if exists(spark, path)]
    return (
        reader.parquet(*existing_paths)
        if existing_paths
        else create_small_dataframe(spark, [], _SCHEMA)
    )


def read_current_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictions made so far."""
    return read_or_empty(spark, table_path(folder), _SCHEMA).drop("block", "load")


def _partition_block() -> Column:
    return pmod(shiftright("start_id", _BLOCK_BITS), _N_BLOCKS)
