"""Test that results remain correct when tasks fail partway through and are retried."""

from collections import Counter

from pyspark import TaskContext
from pyspark.sql import DataFrame

from spokeflow.jobs.land import land
from spokeflow.jobs.stage import stage_rides, read_staged_rides
from spokeflow.operators.ordering import with_global_position
from spokeflow.operators.sampling import split_exact_holdout
from tests.comparing import assert_same_table, to_row_multiset


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task that reads them at the end of its first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_landing_lists_each_file_once(odd, tmp_path):
    landing = land(
        inject_task_failures(odd.read("ride_archives")),
        odd.read("stations"),
        str(tmp_path),
    )
    expected = odd.result("land_archives")
    assert_same_table(landing.files.toArrow(), expected)
    file_sizes = [
        path.stat().st_size
        for path in (tmp_path / "rides").rglob("*")
        if path.is_file()
    ]
    assert sorted(file_sizes) == sorted(expected["n_bytes"].to_pylist())


def test_staging_writes_each_line_once(spark, odd, tmp_path):
    stage_rides(inject_task_failures(odd.read("ride_lines")), str(tmp_path))
    staged_df = read_staged_rides(spark, str(tmp_path)).drop("start_year")
    assert_same_table(staged_df.toArrow(), odd.sql("stage_typed_rides"))


def test_positions_and_holdouts_are_deterministic_across_retries(spark, as_if_large):
    df = spark.range(1000)
    positions_df = with_global_position(inject_task_failures(df), ["id"]).select(
        "id", "position"
    )
    assert to_row_multiset(positions_df) == Counter((n, n) for n in range(1000))
    assert to_row_multiset(
        split_exact_holdout(inject_task_failures(df), ["id"])
    ) == to_row_multiset(split_exact_holdout(df, ["id"]))
