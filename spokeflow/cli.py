"""Command-line interface. Each subcommand's options are derived from its handler's signature."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from spokeflow.jobs import (
    compare,
    explore,
    land,
    sample_set,
    score,
    stage,
    train,
    tune_trees,
)
from spokeflow.jobs.zone_model import train_with_zones
from spokeflow.operators.sampling import DEFAULT_SEED
from spokeflow.plans import clustering
from spokeflow.plans.catalog import get_all_queries
from spokeflow.sources.archives import stream_archives
from spokeflow.sources.data_folder import read_as_tables
from spokeflow.sources.tables import read_table, read_rides_and_stations, stream_table
from spokeflow.streaming.archives import keep_ride_table
from spokeflow.streaming.rides import (
    start_model_error_stream,
    keep_monthly_stats,
    start_training_table_stream,
)
from spokeflow.streaming.starts import start_prediction_stream

_OPTION_HELP = {
    "downloads": "folder of ZIP archives",
    "station_list": "station CSV file",
    "data": "folder with CSV files under rides/ and stations/",
    "tables": "folder with rides.parquet, stations.parquet and the other input tables",
    "prefix": "read only ride files whose name starts with this",
    "out": "folder to write to",
    "name": "name of the model or query",
    "save": "folder that holds saved models",
    "model": "folder of a saved model",
    "k": "number of clusters",
    "counts": "numbers of clusters to try, separated by commas",
    "restarts": "number of random starts",
    "seed": "seed of the random draws",
    "every": "keep running with this trigger interval, such as '1 minute'",
}


def _run_land(
    spark: SparkSession, downloads: str, station_list: str, data: str
) -> None:
    """extract downloaded archives into a data folder"""
    land.run(spark, downloads, station_list, data).files.show(truncate=False)


def _run_sample(spark: SparkSession, downloads: str, out: str) -> None:
    """sample half of all archived trips and write them as CSV"""
    sample_set.run(spark, downloads, out)


def _run_stage(spark: SparkSession, data: str, out: str, prefix: str = "") -> None:
    """upsert ride files into a typed table partitioned by year"""
    stage.run(spark, data, out, prefix)


def _run_tables(spark: SparkSession, data: str, out: str, prefix: str = "") -> None:
    """convert a data folder to the Parquet tables used by queries"""
    for name, table in read_as_tables(spark, data, prefix).items():
        table.write.parquet(f"{out}/{name}.parquet")


def _run_explore(spark: SparkSession, data: str, out: str, prefix: str = "") -> None:
    """write the headline metrics and the data for each chart"""
    explore.run(spark, data, out, prefix).show(vertical=True)


def _run_train(spark: SparkSession, name: str, data: str, save: str) -> None:
    """tune, evaluate and save the duration model"""
    train.run(spark, name, data, save).scores(spark).show()


def _run_train_forest(spark: SparkSession, name: str, tables: str, save: str) -> None:
    """tune, evaluate and save a random forest"""
    tune_trees.run(spark, name, tables, save, tune_trees.FOREST_GRID)


def _run_train_boosting(spark: SparkSession, name: str, tables: str, save: str) -> None:
    """tune, evaluate and save gradient-boosted trees"""
    tune_trees.run(spark, name, tables, save, tune_trees.BOOSTING_GRID)


def _run_train_zones(
    spark: SparkSession, name: str, tables: str, save: str, k: int = 50
) -> None:
    """train models with the start zone as a feature and save the best"""
    train_with_zones(
        *read_rides_and_stations(spark, tables), f"{save}/{name}", n_zones=k
    )


def _run_cluster(
    spark: SparkSession,
    tables: str,
    k: int = 100,
    restarts: int = 1,
    seed: int = DEFAULT_SEED,
    out: str = "",
) -> None:
    """show each cluster's typical ride, or write the results as Parquet"""
    _write_or_show(clustering.typical_rides(spark, tables, k, restarts, seed), out)


def _run_search_clusters(
    spark: SparkSession,
    tables: str,
    counts: str = "50,100",
    restarts: int = 100,
    seed: int = DEFAULT_SEED,
    out: str = "",
) -> None:
    """search over cluster counts and random restarts for ride clustering"""
    cluster_counts = [int(count) for count in counts.split(",")]
    _write_or_show(
        clustering.search_ride_clusters(spark, tables, cluster_counts, restarts, seed),
        out,
    )


def _run_compare(spark: SparkSession, tables: str, out: str) -> None:
    """compare five model families and save the best model"""
    compare.compare(*read_rides_and_stations(spark, tables), out).show()


def _run_score(spark: SparkSession, model: str, tables: str, out: str) -> None:
    """predict the duration for each trip start"""
    starts, stations = (
        read_table(spark, tables, name) for name in ("ride_starts", "stations")
    )
    score.score(model, starts, stations, out).groupBy("status").count().show()


def _run_query(spark: SparkSession, name: str, tables: str, out: str = "") -> None:
    """show the results of a predefined query, or write them as Parquet"""
    queries = get_all_queries()
    if name not in queries:
        raise SystemExit(
            f"no query is named {name!r}; choose from {', '.join(sorted(queries))}"
        )
    _write_or_show(queries[name](spark, tables), out)


def _write_or_show(df: DataFrame, out: str) -> None:
    if out:
        df.write.parquet(out)
    else:
        df.show(100, truncate=False)


def _run_follow_archives(
    spark: SparkSession, downloads: str, out: str, every: str = ""
) -> None:
    """incrementally update a typed ride table as archives are downloaded"""
    keep_ride_table(stream_archives(spark, downloads), out, every).awaitTermination()


def _run_follow_training(
    spark: SparkSession, tables: str, out: str, every: str = ""
) -> None:
    """incrementally update the training table as rides arrive"""
    rides = stream_table(spark, tables, "rides")
    stations = read_table(spark, tables, "stations")
    start_training_table_stream(rides, stations, out, every).awaitTermination()


def _run_follow_stats(
    spark: SparkSession, tables: str, out: str, every: str = ""
) -> None:
    """incrementally update monthly ride statistics as rides arrive"""
    keep_monthly_stats(
        stream_table(spark, tables, "rides"), out, every
    ).awaitTermination()


def _run_follow_error(
    spark: SparkSession, model: str, tables: str, out: str, every: str = ""
) -> None:
    """incrementally update a model's monthly error as rides arrive"""
    rides = stream_table(spark, tables, "rides")
    stations = read_table(spark, tables, "stations")
    start_model_error_stream(
        rides, stations, PipelineModel.load(model), out, every
    ).awaitTermination()


def _run_follow_starts(
    spark: SparkSession, model: str, tables: str, out: str, every: str = ""
) -> None:
    """predict each trip's duration as it starts"""
    starts = stream_table(spark, tables, "ride_starts")
    stations = read_table(spark, tables, "stations")
    start_prediction_stream(starts, stations, model, out, every).awaitTermination()


COMMANDS = {
    "land": _run_land,
    "sample": _run_sample,
    "stage": _run_stage,
    "tables": _run_tables,
    "explore": _run_explore,
    "train": _run_train,
    "train-forest": _run_train_forest,
    "train-boosting": _run_train_boosting,
    "train-zones": _run_train_zones,
    "cluster": _run_cluster,
    "search-clusters": _run_search_clusters,
    "compare": _run_compare,
    "score": _run_score,
    "query": _run_query,
    "follow-archives": _run_follow_archives,
    "follow-training": _run_follow_training,
    "follow-stats": _run_follow_stats,
    "follow-error": _run_follow_error,
    "follow-starts": _run_follow_starts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand using the session configured by ``spark-submit``."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    if command == "queries":
        for name, query in get_all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spokeflow").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"spokeflow {command}").getOrCreate()
    COMMANDS[command](spark, **args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spokeflow", description="Bike trip analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="list the ready-made queries")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        _, *params = inspect.signature(handler).parameters.values()
        for param in params:
            subparser.add_argument(
                "--" + param.name.replace("_", "-"),
                type=param.annotation,
                required=param.default is param.empty,
                default=argparse.SUPPRESS,
                help=_OPTION_HELP[param.name],
            )
    return parser
