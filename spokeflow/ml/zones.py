"""Start zones: clusters of start coordinates used as a categorical feature in duration models."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokeflow.ml.features import ZONE_COLUMN
from spokeflow.ml.kmeans import fit_centres, with_nearest_centre
from spokeflow.ml.stages import FittedStage, param
from spokeflow.operators.datasets import START_COORDINATE_COLUMNS
from spokeflow.operators.sampling import DEFAULT_SEED
from spokeflow.operators.scaling import Scaler

_ZSCORE_PREFIX = "z_"


class StartZoneModel(FittedStage):
    """Adds ``ride_cluster``, the start zone ID as a string; null if coordinates are missing."""

    means = param("means", "what is subtracted from each column")
    deviations = param("deviations", "what each column is then divided by")
    centres = param("centres", "each zone's centre in these units")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        get = self.getOrDefault
        df = dataset.drop(ZONE_COLUMN)
        z_scores = Scaler(0, get(self.means), get(self.deviations)).scaled(
            _ZSCORE_PREFIX
        )
        clustered_df = with_nearest_centre(
            df.withColumns(z_scores), list(z_scores), np.array(get(self.centres))
        )
        return clustered_df.select(
            *df.columns, col("cluster").cast("string").alias(ZONE_COLUMN)
        )


def fit_start_zones(
    rides: DataFrame,
    columns: Sequence[str] = START_COORDINATE_COLUMNS,
    k: int = 50,
    seed: int = DEFAULT_SEED,
) -> StartZoneModel:
    """Fit k-means on the standardised ``columns``; stations are weighted by their ride count."""
    valid_rides = rides.dropna(subset=columns)
    scaler = Scaler.z_scores(valid_rides, columns)
    z_scores = scaler.scaled(_ZSCORE_PREFIX)
    centres = fit_centres(valid_rides.withColumns(z_scores), list(z_scores), k, seed)
    return StartZoneModel(
        means=scaler.centres, deviations=scaler.deviations, centres=centres.tolist()
    )
