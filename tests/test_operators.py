"""Test generic operators against NumPy and plain Python, with skewed keys and many partitions."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha1, when

from spokeflow.operators import encoding, ordering
from spokeflow.operators.components import with_connected_component
from spokeflow.operators.encoding import LevelOrder, DistributedLevels, learn_levels
from spokeflow.operators.lookup import Lookup
from spokeflow.operators.quantiles import (
    find_box_outliers,
    compute_box_stats,
    compute_exact_quantiles,
)
from spokeflow.operators.scaling import Scaler, compute_column_moments
from tests.comparing import to_row_multiset


def test_lookup_above_size_threshold_is_not_broadcast(frame, as_if_large, capsys):
    lookup = Lookup(frame([("a", 1), (None, 2)], "key string, n int"), ["key"])
    joined_df = lookup.attach(frame([("a",), (None,), ("z",)], "key string"), "left")
    assert to_row_multiset(joined_df) == Counter([("a", 1), (None, 2), ("z", None)])
    joined_df.explain()
    assert not lookup.is_small and "Broadcast" not in capsys.readouterr().out


def test_shuffled_lookup_uses_skew_join_for_hot_key(
    spark, as_if_large, configure, capsys
):
    configure("spark.sql.shuffle.partitions", "16")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10000")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10000")
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000).alias("key")
    df = spark.range(0, 60_000, 1, 4).select(
        skewed_key, sha1(col("id").cast("string")).alias("x")
    )
    joined_df = Lookup(df.groupBy("key").count(), ["key"]).attach(df)
    aggregated_df = joined_df.groupBy("key").agg(
        count("x").alias("n"), F.max("count"), F.max("x")
    )
    assert all(row[1] == row[2] for row in aggregated_df.collect())
    aggregated_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_positions_and_lags_span_partition_and_block_boundaries(
    frame, as_if_large, monkeypatch
):
    monkeypatch.setattr(ordering, "_BLOCK_BITS", 3)
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "a", None]), rng.choice([0, 0, n]), n) for n in range(200)
    ]
    df = frame(rows, "series string, x int, id int")
    indexed_df = ordering.with_global_position(df, ["x", "id"], ["series"])
    lagged_df = ordering.with_lag(indexed_df, "id", "previous", ["series"])

    expected = Counter()
    for series in ("a", None):
        ids = [row[2] for row in sorted(row for row in rows if row[0] == series)]
        expected.update(
            zip(ids, range(200), [len(ids)] * 200, [None, *ids], strict=False)
        )
    assert (
        to_row_multiset(lagged_df.select("id", "position", "length", "previous"))
        == expected
    )


def test_first_n_per_group_numbers_rows_across_gaps_and_blocks(frame, monkeypatch):
    monkeypatch.setattr(ordering, "_BLOCK_BITS", 3)
    rows = [("long", 3 * n) for n in range(50)] + [("short", 7), ("short", 900)]
    first_n_df = ordering.get_first_n_per_group(
        frame(rows[::-1], "file string, line bigint"), "file", "line", 10
    )
    expected_long_rows = [("long", 3 * n, n + 1) for n in range(10)]
    assert to_row_multiset(first_n_df) == Counter(
        [*expected_long_rows, ("short", 7, 1), ("short", 900, 2)]
    )


def test_exact_quantiles_match_numpy_across_magnitudes(frame, as_if_large):
    rng = np.random.default_rng(3)
    samples = {
        "wide": rng.standard_cauchy(999) ** 3,
        "tight": 41 + rng.random(400) / 1e6,
        "tied": rng.integers(-2, 3, 500).astype(float),
        None: np.array([7.0]),
    }
    df = frame(
        [(name, x) for name in samples for x in samples[name]], "name string, x double"
    )
    probabilities = {"least": 0.0, "p10": 0.1, "median": 0.5, "greatest": 1.0}
    actual = compute_exact_quantiles(
        df.groupBy("name", "x").count(), "x", ["name"], probabilities
    ).collect()
    assert {row.name: row[1:] for row in actual} == {
        name: pytest.approx(
            tuple(np.quantile(values, list(probabilities.values()))), rel=1e-13
        )
        for name, values in samples.items()
    }


def test_box_stats_and_outliers_without_grouping(frame):
    df = frame([(1,), (2,), (3,), (4,), (100,), (None,)], "x int")
    assert compute_box_stats(df, "x", []).collect() == [(5, 2.0, 3.0, 4.0, 1, 4, 1)]
    assert find_box_outliers(df, "x", []).collect() == [(100, "high", 7.0)]


def test_approx_quartiles_are_within_one_percent_rank_error(tables):
    rides = tables.sql_frame("exploration_dataset")
    group_cols = ["start_station_id", "member_type", "measure"]
    grouped = (
        rides.melt(group_cols[:2], ["label", "distance"], "measure")
        .dropna()
        .groupby(group_cols)
        .value
    )
    approx_stats = tables.result_frame("approx_box_stats").set_index(group_cols)
    assert len(approx_stats) == grouped.ngroups
    for group_key, values in grouped:
        row = approx_stats.loc[group_key]
        sorted_values = np.sort(values)
        n = len(values)
        assert (row.n_values, row.min_value, row.max_value) == pytest.approx(
            (n, *sorted_values[[0, -1]])
        )
        for p, estimate in ((0.25, row.q1), (0.5, row["median"]), (0.75, row.q3)):
            ranks = np.clip(
                [np.floor((p - 0.01) * n), np.ceil((p + 0.01) * n) + 1], 1, n
            )
            low, high = sorted_values[ranks.astype(int) - 1]
            assert low - 1e-12 <= estimate <= high + 1e-12


def test_connected_components_of_chain_star_and_isolated_vertex(spark, frame):
    chain_edges = [(n, n + 1) for n in range(199)]
    star_edges = [(250, n) for n in range(200, 300)]
    components_df = with_connected_component(
        spark.range(301), "id", frame(chain_edges + star_edges, "a bigint, b bigint")
    )
    stats_df = components_df.groupBy("component").agg(
        F.min("id"), F.max("id"), count("*")
    )
    component_stats = sorted(row[1:] for row in stats_df.collect())
    assert component_stats == [(0, 199, 200), (200, 299, 100), (300, 300, 1)]


@pytest.mark.parametrize("max_listed", [100, 2])
def test_in_memory_and_distributed_levels_encode_only_fitted_categories(
    frame, monkeypatch, max_listed
):
    monkeypatch.setattr(encoding, "MAX_LISTED_LEVELS", max_listed)
    schema = "first string, second string"
    train_df = frame([("b", "y"), ("b", "x"), ("a", None)], schema)
    levels = learn_levels(train_df, ["first", "second"], LevelOrder.FREQUENCY)
    assert (
        isinstance(levels, DistributedLevels) == (max_listed == 2)
        and levels.n_slots == 4
    )

    encoded_df = levels.with_slots(
        frame([("a", "x"), ("b", "y"), ("z", None)], schema), first=10
    )
    slots_df = encoded_df.select("first", "first_slot", "second_slot")
    assert to_row_multiset(slots_df) == Counter(
        [("a", 11, 12), ("b", 10, 13), ("z", None, None)]
    )


@pytest.mark.parametrize(
    ("learn", "expected"),
    [
        (Scaler.unit_deviation, [0.248069, 0.496139, 0.992278, 2.480695]),
        (Scaler.z_scores, [-0.930949, -0.644503, -0.071611, 1.647064]),
    ],
)
def test_scalers_scale_values_and_map_constant_columns_to_zero(frame, learn, expected):
    df = frame([(x, 0.1) for x in (1, 2, 4, 10)], "x int, constant double")
    scaled_rows = df.withColumns(learn(df, ["x", "constant"]).scaled()).collect()
    assert [row.x for row in scaled_rows] == pytest.approx(expected, abs=1e-6)
    assert {row.constant for row in scaled_rows} == {0.0}


def test_constant_column_has_zero_stddev_across_partitions(spark):
    df = (
        spark.range(0, 9000, 1, 9)
        .where("id > 1234")
        .select(lit(-122.419416).alias("lon"))
    )
    assert compute_column_moments(df, ["lon"]).collect() == [
        ("lon", 7765, -122.419416, 0.0)
    ]


def test_markers_label_every_station_with_coordinates(odd):
    assert to_row_multiset(
        odd.result("station_markers").select(["station_row", "capacity", "popup"])
    ) == (
        Counter(
            [
                (0, 18, "41.41,-48.56"),
                (1, 15, "41.3,-48.6"),
                (2, 2**31 + 4, "41.35,-48.62"),
                (3, None, "41.4,-48.55"),
                (7, 2, "41.33,-48.66"),
                (9, 0, "0.00001,-48.0"),
                (11, 14, "41.31,-48.51"),
                (13, 14, "41.37,-48.58"),
            ]
        )
    )
