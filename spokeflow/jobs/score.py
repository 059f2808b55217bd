"""Score a batch of trip starts with a saved duration model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from spokeflow.ml.scoring import PREDICTIONS_SCHEMA, score_starts


def score(
    model_path: str, starts: DataFrame, stations: DataFrame, output_dir: str
) -> DataFrame:
    """Score distinct trip starts, write them to a new table at ``output_dir`` and return it."""
    predictions = score_starts(
        PipelineModel.load(model_path), starts.distinct(), stations
    )
    predictions.write.parquet(output_dir)
    return starts.sparkSession.read.schema(PREDICTIONS_SCHEMA).parquet(output_dir)
