"""Walk-forward backtest with yearly retraining, to estimate prediction error on future trips."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    sqrt,
    when,
    year,
)

from spokeflow.functions.literals import array_literal
from spokeflow.ml.linear import Glm, LinearRegressor
from spokeflow.operators.lookup import Lookup
from spokeflow.operators.residuals import residual, rmse_log, rmse_seconds


def backtest(usable_rides: DataFrame, regressor: LinearRegressor = Glm()) -> DataFrame:
    """Evaluate each year after the first using a model trained on all prior years.

    Rides whose member type is absent from prior years are counted in ``n_unseen`` and not scored.
    The baseline predicts each member type's historical mean. The number of passes over the data
    does not grow with the number of years.
    """
    rides_with_year = usable_rides.withColumn("year", year("start_ts"))
    prior_years = Window.partitionBy("member_type").orderBy("year")
    prior_years = prior_years.rowsBetween(Window.unboundedPreceding, -1)
    baseline = F.sum("total").over(prior_years) / F.sum("n_rides").over(prior_years)
    yearly_totals = rides_with_year.groupBy("member_type", "year").agg(
        count("*").alias("n_rides"), F.sum("label").alias("total")
    )
    baseline_lookup = Lookup(
        yearly_totals.withColumn("baseline", baseline), ["member_type", "year"]
    )
    counts_by_year = dict(
        sorted(baseline_lookup.table.groupBy("year").sum("n_rides").collect())
    )

    fold = (array_position(array_literal(counts_by_year, "int"), col("year")) - 1).cast(
        "int"
    )
    n_train = get(
        array_literal(accumulate(counts_by_year.values(), initial=0), "bigint"), fold
    )
    predictions = regressor.predict_from_earlier_folds(
        rides_with_year.withColumn("fold", fold), len(counts_by_year)
    )
    prediction_if_seen = when(isnotnull("baseline"), col("prediction"))
    return (
        baseline_lookup.attach(predictions)
        .withColumn("prediction", prediction_if_seen)
        .groupBy("year")
        .agg(
            n_train.alias("n_train"),
            count("baseline").alias("n_scored"),
            count_if(isnull("baseline")).alias("n_unseen"),
            avg(residual()).alias("mean_residual"),
            rmse_log(),
            rmse_seconds(),
            sqrt(avg((col("label") - col("baseline")) ** 2)).alias("baseline_rmse_log"),
        )
    )
