"""Predict the duration of trips that have just started."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from spokeflow.functions.measures import log_duration_to_seconds
from spokeflow.ml.features import get_encoder
from spokeflow.operators.datasets import START_COORDINATE_COLUMNS
from spokeflow.operators.stations import get_station_coordinates

PREDICTIONS_SCHEMA = (
    "start_id bigint, status string, prediction double, predicted_seconds double"
)


def score_starts(
    model: PipelineModel, starts: DataFrame, stations: DataFrame
) -> DataFrame:
    """Predict the duration for each trip start, or report in ``status`` why it cannot be scored.

    Nothing is fitted on the input, so each row is scored independently.
    """
    encoder = get_encoder(model)
    status = (
        when(isnull("start_ts"), "no_time")
        .when(isnull("start_lat"), "no_station")
        .when(~encoder.knows_member_type(), "unseen_member_type")
        .otherwise("scored")
    )
    # Tree models reject nulls, so fill in placeholders and null out those predictions afterwards.
    placeholder_ts = lit("2000-01-01").cast("timestamp_ntz")
    input_df = (
        starts.join(get_station_coordinates(stations), "start_station_id", "left")
        .withColumns(
            {"status": status, "start_ts": coalesce("start_ts", placeholder_ts)}
        )
        .fillna(0.0, subset=START_COORDINATE_COLUMNS)
    )
    prediction = when(col("status") == "scored", col("prediction"))
    return model.transform(input_df).select(
        "start_id",
        "status",
        prediction.alias("prediction"),
        log_duration_to_seconds(prediction).alias("predicted_seconds"),
    )
