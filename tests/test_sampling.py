"""Test that samples, splits and folds are unbiased, correctly sized and partition-independent."""

from collections import Counter
from math import sqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from spokeflow.operators import sampling
from tests.comparing import assert_same_table, to_row_multiset


def is_within_sampling_tolerance(count: int, fraction: float, total: int) -> bool:
    return abs(count - fraction * total) <= 3 * sqrt(total)


def test_bernoulli_sample_is_unbiased_and_preserves_row_values(town):
    rides_by_id = {row["ride_id"]: row for row in town.raw("rides")}
    sampled_rows = town.result("bernoulli_sample").to_pylist()
    assert all(row == rides_by_id[row["ride_id"]] for row in sampled_rows)
    for key_fn in (lambda row: row["member_type"], lambda row: row["ride_id"] % 2):
        total_counts, sample_counts = Counter(
            map(key_fn, rides_by_id.values())
        ), Counter(map(key_fn, sampled_rows))
        assert all(
            is_within_sampling_tolerance(sample_counts[key], 0.5, total)
            for key, total in total_counts.items()
        )


def test_sample_estimates_match_bernoulli_sample(tables):
    def count_by_group(rides):
        return Counter(
            (r["member_type"], r["start_ts"] and r["start_ts"].weekday()) for r in rides
        )

    sample_counts = count_by_group(tables.result("bernoulli_sample").to_pylist())
    assert to_row_multiset(tables.result("sample_estimates")) == Counter(
        (
            *group,
            n,
            sample_counts[group],
            2 * sample_counts[group],
            (2 * sample_counts[group] - n) / n,
        )
        for group, n in count_by_group(tables.raw("rides")).items()
    )


def test_sample_is_independent_of_split_and_other_seeds(spark):
    sample_df = sampling.bernoulli_sample(spark.range(20_000), ["id"], seed=1)
    n_sampled, n_train, n_overlap = (
        sampling.random_split(sample_df, ["id"], seed=1)
        .agg(
            F.count("*"),
            count_if(col("split") == "train"),
            count_if(sampling.is_sampled(["id"], seed=2)),
        )
        .first()
    )
    assert (
        is_within_sampling_tolerance(n_sampled, 0.5, 20_000)
        and is_within_sampling_tolerance(n_train, 0.7, n_sampled)
        and is_within_sampling_tolerance(n_overlap, 0.5, n_sampled)
    )


def test_random_split_covers_training_dataset(tables):
    split = tables.result("random_split")
    expected = tables.sql("training_dataset").select(
        ["ride_id", "station_row", "label"]
    )
    assert_same_table(split.drop_columns("split"), expected)
    assert is_within_sampling_tolerance(
        split["split"].to_pylist().count("train"), 0.7, split.num_rows
    )


def test_comparison_dataset_holds_out_exactly_33_percent(tables):
    dataset = tables.result("model_comparison_dataset")
    without_split = dataset.drop_columns("split")
    assert_same_table(
        without_split, tables.sql("comparison_rides").select(without_split.column_names)
    )
    assert dataset["split"].to_pylist().count("holdout") == round(
        33 * dataset.num_rows / 100
    )


@pytest.mark.parametrize(
    ("n_rows", "share", "n_holdout"),
    [(0, 0.33, 0), (50, 0.33, 16), (150, 0.33, 50), (4, 1.0, 4)],
)
def test_holdout_size_rounds_half_to_even(spark, n_rows, share, n_holdout):
    split_df = sampling.split_exact_holdout(spark.range(n_rows), ["id"], share)
    assert sampling.get_holdout_rows(split_df).count() == n_holdout


def test_remainder_rows_are_assigned_to_first_folds(tables):
    folds = tables.result("assign_folds")
    key_cols = ["ride_id", "station_row"]
    assert_same_table(
        folds.select(key_cols), tables.sql("training_dataset").select(key_cols)
    )
    assert Counter(folds["fold"].to_pylist()) == Counter(
        n % 7 for n in range(folds.num_rows)
    )


def test_fewer_rows_than_folds(spark):
    folds_df = sampling.assign_balanced_folds(spark.range(3), ["id"])
    assert sorted(row.fold for row in folds_df.collect()) == [0, 1, 2]


def test_folds_are_deterministic_across_repartitioning_and_multiple_passes(
    spark, monkeypatch
):
    df = spark.range(30_001)
    single_pass_folds = to_row_multiset(sampling.assign_balanced_folds(df, ["id"]))
    monkeypatch.setattr(sampling, "_MAX_FETCHED_TICKETS", 6)
    assert (
        to_row_multiset(sampling.assign_balanced_folds(df.repartition(5), ["id"]))
        == single_pass_folds
    )
    assert Counter(fold for _, fold in single_pass_folds) == Counter(
        n % 7 for n in range(30_001)
    )


def test_exact_holdout_rejects_heavily_duplicated_key(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_MAX_FETCHED_TICKETS", 6)
    with pytest.raises(ValueError, match="do not identify"):
        sampling.split_exact_holdout(spark.range(20).withColumn("key", lit(1)), ["key"])


def test_bernoulli_sample_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.bernoulli_sample(spark.range(1), ["id"], share=50)
