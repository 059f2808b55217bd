"""Test that streaming jobs match batch results regardless of batching, order and restarts."""

from collections import Counter
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, udf
from pyspark.sql.streaming import StreamingQuery

from spokeflow.plans.inputs import fit_and_save_linear_model
from spokeflow.sources.tables import stream_table
from spokeflow.streaming import sinks
from spokeflow.streaming.archives import (
    read_current_rides,
    keep_ride_table,
    read_unreadable_archives,
)
from spokeflow.streaming.rides import keep_monthly_stats, start_training_table_stream
from spokeflow.streaming.sinks import start_summary_stream, read_result, read_summary
from spokeflow.streaming.starts import (
    read_current_predictions,
    start_prediction_stream,
    read_predictions_in_blocks,
    insert_new_predictions,
)
from tests import brute_force, odd_tables
from tests.comparing import CachedQueryRunner, assert_same_table, to_row_multiset

StartJob = Callable[[DataFrame, str], StreamingQuery]


@pytest.fixture
def deliver(spark, tmp_path: Path) -> Callable[[str, Sequence[list], StartJob], str]:
    """Run a job once per micro-batch, deleting its last commit to force a replay on restart."""

    def run_batches(
        table_name: str, batches: Sequence[list], start_job: StartJob
    ) -> str:
        source_dir = tmp_path / f"{table_name}.parquet"
        job_dir = tmp_path / "job"
        source_dir.mkdir()
        for batch_id, rows in enumerate(batches):
            pq.write_table(
                odd_tables.to_arrow_table(table_name, rows),
                source_dir / f"{batch_id}.parquet",
            )
            start_job(
                stream_table(spark, str(tmp_path), table_name), str(job_dir)
            ).awaitTermination()
            for file_name in (str(batch_id), f".{batch_id}.crc"):
                (job_dir / "checkpoint" / "commits" / file_name).unlink()
        return str(job_dir)

    return run_batches


def get_expected_latest_rides(archives: list[dict]) -> Counter:
    return Counter(
        (file_name, line_no, archive_id, *values)
        for file_name, (archive_id, content) in brute_force.get_latest_members(
            archives
        ).items()
        for line_no, *values in brute_force.parse_typed_rows(content)
    )


def test_ingest_keeps_latest_version_of_each_archive_member(tables):
    expected = get_expected_latest_rides(tables.raw("ride_archives"))
    assert to_row_multiset(tables.result("stream_archive_ingest")) == expected


def test_ingest_is_idempotent_and_order_independent(spark, odd, deliver):
    archives_by_id = {row[0]: row for row in odd_tables.make_edge_case_archives()}
    ids_per_batch = [[1, 10, 11], [9, 3, 12, 13], [2, 4, 5, 6]]
    job_dir = deliver(
        "ride_archives",
        [[archives_by_id[n] for n in ids] for ids in ids_per_batch],
        keep_ride_table,
    )
    assert to_row_multiset(
        read_current_rides(spark, job_dir)
    ) == get_expected_latest_rides(odd.raw("ride_archives"))
    unreadable_archives = read_unreadable_archives(spark, job_dir).collect()
    assert sorted(row.archive_id for row in unreadable_archives) == [10, 11, 12, 13]


def test_training_table_stream_writes_each_ride_exactly_once(spark, odd, deliver):
    def start_job(stream_df, output_dir):
        return start_training_table_stream(stream_df, odd.read("stations"), output_dir)

    rides = odd_tables.make_edge_case_rides()
    job_dir = deliver("rides", [rides[1::2], rides[::2]], start_job)
    assert_same_table(
        read_result(spark, job_dir).toArrow(), odd.sql("training_dataset")
    )


def test_late_rides_are_aggregated_by_event_month(spark, odd, deliver):
    rides = odd_tables.make_edge_case_rides()
    job_dir = deliver("rides", [rides[1::2], [], rides[::2]], keep_monthly_stats)
    assert_same_table(
        read_summary(spark, job_dir).toArrow(), odd.sql("stream_monthly_ride_stats")
    )


def test_running_job_processes_new_files_and_preserves_session_config(
    spark, configure, tmp_path, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "50")
    monkeypatch.setattr(sinks, "_VERSIONS_KEPT", 1)
    source_dir = tmp_path / "rides.parquet"
    job_dir = str(tmp_path / "job")
    source_dir.mkdir()
    query = keep_monthly_stats(
        stream_table(spark, str(tmp_path), "rides"), job_dir, every="1 second"
    )
    try:
        for ride_id in (1, 2):
            batch = odd_tables.to_arrow_table("rides", [odd_tables.make_ride(ride_id)])
            pq.write_table(batch, tmp_path / "new")
            (tmp_path / "new").rename(source_dir / f"{ride_id}.parquet")
            query.processAllAvailable()
            assert [row.n_rides for row in read_summary(spark, job_dir).collect()] == [
                ride_id
            ]
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 50
    assert len(list(Path(job_dir, "table").iterdir())) == 1


def test_failed_batch_leaves_previous_summary_readable(spark, tmp_path):
    source_dir = tmp_path / "rides.parquet"
    job_dir = str(tmp_path / "job")
    failure_marker = tmp_path / "alarm"
    source_dir.mkdir()

    @udf("bigint")
    def fail_if_marker_exists(count):
        if failure_marker.exists():
            raise RuntimeError("a failure made up for the test")
        return count

    def ingest_ride(ride_id: int) -> None:
        batch = odd_tables.to_arrow_table("rides", [odd_tables.make_ride(ride_id)])
        pq.write_table(batch, source_dir / f"{ride_id}.parquet")
        counts_df = (
            stream_table(spark, str(tmp_path), "rides").groupBy("member_type").count()
        )
        start_summary_stream(
            counts_df.select(fail_if_marker_exists("count")), job_dir, None
        ).awaitTermination()

    ingest_ride(1)
    failure_marker.touch()
    with pytest.raises(StreamingQueryException, match="made up"):
        ingest_ride(2)
    assert read_summary(spark, job_dir).collect() == [(1,)]
    failure_marker.unlink()
    ingest_ride(3)
    ingest_ride(4)
    assert read_summary(spark, job_dir).collect() == [(4,)]


def test_batches_clean_up_scratch_files(deliver, scratch_bytes):
    archives = odd_tables.make_edge_case_archives()
    deliver("ride_archives", [archives[:3], archives[3:]], keep_ride_table)
    assert scratch_bytes() == 0


def test_streaming_predictions_match_batch_predictions(town):
    assert_same_table(
        town.result("stream_score_ride_starts"), town.result("score_ride_starts")
    )


def test_prediction_stream_deduplicates_redelivered_starts(spark, odd, deliver):
    model_path = fit_and_save_linear_model(spark, odd.folder)
    starts = odd_tables.make_edge_case_starts()

    def start_job(stream_df, output_dir):
        return start_prediction_stream(
            stream_df, odd.read("stations"), model_path, output_dir
        )

    job_dir = deliver("ride_starts", [starts[5:], [], starts[:10]], start_job)
    assert_same_table(
        read_current_predictions(spark, job_dir).toArrow(),
        odd.result("score_ride_starts"),
    )


def test_replay_completes_partial_batch_and_preserves_existing_files(
    spark, odd, tmp_path
):
    model = PipelineModel.load(fit_and_save_linear_model(spark, odd.folder))
    starts_df = odd.read("ride_starts")
    stations_df = odd.read("stations")
    job_dir = str(tmp_path)
    insert_new_predictions(
        model, starts_df.where(col("start_id") % 2 == 0), stations_df, job_dir
    )
    existing_files = set(tmp_path.rglob("*.parquet"))
    insert_new_predictions(model, starts_df, stations_df, job_dir)
    assert existing_files and existing_files < set(tmp_path.rglob("*.parquet"))
    assert_same_table(
        read_current_predictions(spark, job_dir).toArrow(),
        odd.result("score_ride_starts"),
    )


def test_late_start_lookup_reads_only_matching_id_block(spark, odd, frame, deliver):
    model_path = fit_and_save_linear_model(spark, odd.folder)
    starts = [(n * 10**6 + i, None, None, None) for n in range(-1, 4) for i in range(3)]

    def start_job(stream_df, output_dir):
        return start_prediction_stream(
            stream_df, odd.read("stations"), model_path, output_dir
        )

    job_dir = deliver("ride_starts", [starts], start_job)
    block_df = read_predictions_in_blocks(
        frame([(10**6 + 7,)], "start_id bigint"), job_dir
    )
    assert sorted(row.start_id - 10**6 for row in block_df.collect()) == [0, 1, 2]
    assert (
        len(block_df.inputFiles()) == 1
        and read_current_predictions(spark, job_dir).count() == 15
    )


def test_reports_monthly_error_for_model_trained_on_csv_history(
    spark, tables, tmp_path
):
    typed_rides = tables.sql("stage_typed_rides").drop_columns(
        ["file_name", "line_no", "n_malformed"]
    )
    history_dir = odd_tables.write_tables(
        tmp_path,
        rides=[
            (ride_id, *row.values())
            for ride_id, row in enumerate(typed_rides.to_pylist())
        ],
        stations=[tuple(row.values()) for row in tables.raw("stations")],
    )
    train = CachedQueryRunner(spark, history_dir).sql_frame("usable_rides")
    rides = tables.sql_frame("usable_rides")
    rides = rides[rides.member_type.isin(train.member_type)].copy()
    rides["prediction"] = brute_force.predict_least_squares(train, rides)
    rides_by_month = rides.groupby(
        [timestamp.date().replace(day=1) for timestamp in rides.start_ts]
    )

    actual = {
        row[0]: row[1:] for row in to_row_multiset(tables.result("stream_model_error"))
    }
    assert actual == {
        month: pytest.approx(
            (
                len(month_rides),
                month_rides.label.mean(),
                month_rides.prediction.mean(),
                brute_force.rmse(month_rides.label, month_rides.prediction),
                brute_force.rmse(
                    np.expm1(month_rides.label), np.expm1(month_rides.prediction)
                ),
            )
        )
        for month, month_rides in rides_by_month
    }
