"""Test jobs end to end, through the CLI where a command exists."""

import logging
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from spokeflow import cli
from spokeflow.jobs import train
from spokeflow.jobs.stage import read_staged_rides
from spokeflow.jobs.zone_model import train_with_zones
from spokeflow.operators.datasets import build_comparison_dataset, filter_complete_rides
from spokeflow.operators.residuals import compute_rmse
from spokeflow.operators.sampling import get_holdout_rows
from spokeflow.plans.catalog import get_all_queries
from spokeflow.schemas import STATION_FIELDS
from spokeflow.sources.csv_files import read_stations
from spokeflow.streaming.starts import read_current_predictions
from tests import odd_tables
from tests.comparing import CachedQueryRunner, assert_same_table, to_row_multiset
from tests.odd_tables import HEADER, STATIONS, csv_line, make_zip

RIDES = odd_tables.make_valid_rides(300)


def run_cli(command: str, **options: Path | str | int) -> None:
    cli.main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Path:
    """Land ``RIDES`` from two ZIP archives and return the data directory."""
    root = tmp_path_factory.mktemp("landed")
    (root / "downloads").mkdir()
    for name, rides in {"first": RIDES[:100], "second": RIDES[100:]}.items():
        text = "\n".join([HEADER, *map(csv_line, rides)])
        (root / "downloads" / f"{name}.zip").write_bytes(
            make_zip([(f"{name}.csv", text)])
        )
    stations = (
        odd_tables.to_arrow_table("stations", STATIONS)
        .drop_columns("station_row")
        .to_pandas()
    )
    headers = [field.header for field in STATION_FIELDS]
    stations.to_csv(root / "stations.csv", header=headers, index=False)
    data_dir = root / "data"
    run_cli(
        "land",
        downloads=root / "downloads",
        station_list=root / "stations.csv",
        data=data_dir,
    )
    return data_dir


@pytest.fixture(scope="module")
def same_rides(spark, tmp_path_factory) -> CachedQueryRunner:
    folder = tmp_path_factory.mktemp("tables")
    return CachedQueryRunner(
        spark, odd_tables.write_tables(folder, rides=RIDES, stations=STATIONS)
    )


def test_queries_run_on_tables_built_from_landed_data(data, same_rides, tmp_path):
    run_cli("tables", data=data, out=tmp_path)
    run_cli(
        "query",
        name="member_weekday_profile",
        tables=tmp_path,
        out=tmp_path / "profile",
    )
    assert_same_table(
        pq.read_table(tmp_path / "profile"), same_rides.sql("member_weekday_profile")
    )
    with pytest.raises(SystemExit, match="choose from"):
        run_cli("query", name="nothing", tables=tmp_path)


def test_every_query_is_listed_with_description(capsys):
    run_cli("queries")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        list(descriptions) == list(get_all_queries())
        and "None" not in descriptions.values()
    )


def test_training_logs_counts_and_saves_model_fitted_on_all_rides(
    spark, data, same_rides, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "spokeflow"):
        result = train.run(spark, "duration", str(data), str(tmp_path))
    usable_rides = same_rides.sql("usable_rides")
    counts = (result.n_rides, result.n_stations, result.n_joined, result.n_usable)
    assert counts == (
        300,
        14,
        same_rides.sql("training_rides").num_rows,
        usable_rides.num_rows,
    )
    assert (
        "300 rides and 14 stations" in caplog.text
        and "max_iter=40, tol=" in caplog.text
    )

    rides = spark.createDataFrame(usable_rides)
    saved_model = PipelineModel.load(str(tmp_path / "duration"))
    refitted_model = result.on_all.best.candidate.fit(rides)
    assert compute_rmse(saved_model.transform(rides)) == pytest.approx(
        compute_rmse(refitted_model.transform(rides))
    )
    with pytest.raises(FileExistsError):
        run_cli("train", name="duration", data=data, save=tmp_path)


def test_training_scores_flag_one_best_model_per_search(town):
    scores = town.result_frame("train_duration_model")
    assert (
        len(scores.drop_duplicates(["search", "family", "reg_param", "max_iter"])) == 16
    )
    best_scores = scores[scores.is_best].set_index("search").sort_index()
    np.testing.assert_allclose(
        best_scores.cv_rmse, scores.groupby("search").cv_rmse.min()
    )
    assert list(scores.holdout_rmse.notna()) == list(
        scores.is_best & (scores.search == "train")
    )


def test_saved_forest_batch_and_streaming_predictions_match(spark, odd, tmp_path):
    run_cli("train-forest", name="forest", tables=odd.folder, save=tmp_path)
    run_cli(
        "score", model=tmp_path / "forest", tables=odd.folder, out=tmp_path / "batch"
    )
    run_cli(
        "follow-starts",
        model=tmp_path / "forest",
        tables=odd.folder,
        out=tmp_path / "live",
    )
    batch_predictions = to_row_multiset(pq.read_table(tmp_path / "batch"))
    assert (
        to_row_multiset(read_current_predictions(spark, str(tmp_path / "live")))
        == batch_predictions
    )
    assert len({status for _, status, _, _ in batch_predictions}) == 4


def test_clustering_commands_accept_hyperparameters(same_rides, tmp_path):
    run_cli(
        "cluster", tables=same_rides.folder, k=4, restarts=2, out=tmp_path / "typical"
    )
    run_cli(
        "search-clusters",
        tables=same_rides.folder,
        counts="2,3",
        restarts=4,
        out=tmp_path / "all",
    )
    assert [pq.read_table(tmp_path / name).num_rows for name in ("typical", "all")] == [
        4,
        20,
    ]
