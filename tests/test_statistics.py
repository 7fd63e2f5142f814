"""Tests for ranks, quartiles, histograms, missing values and correlations."""

from decimal import Decimal

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, dayofmonth, desc, when

from salescast.operators import correlation
from salescast.operators.distributions import describe, histogram, to_log_scale
from salescast.operators.profiling import count_missing_values
from salescast.operators.ranking import quartile_edges, rank_rows, value_counts
from tests import shops
from tests.comparison import to_sorted_rows


def make_value_counts(spark, values):
    return value_counts(shops.make_df(spark, x=values), "x")


@given(
    st.lists(
        st.tuples(st.sampled_from("aaabc"), st.integers(-40, 40), st.integers(1, 4)),
        min_size=1,
    )
)
@example(
    [("a", value, 1 + value % 3) for value in range(200)]
    + [("b", 1, 500), ("b", 2, 1), ("c", 7, 1)]
)
def test_quartiles_across_partitions_match_numpy(spark, as_if_large, rows):
    names, values, weights = zip(*rows)
    counts_df = value_counts(
        shops.make_df(spark, name=names, x=values, copies=weights),
        "x",
        ["name"],
        "copies",
    )
    expected = [
        (
            name,
            edge,
            np.quantile(
                [
                    x
                    for group_name, x, weight in rows
                    if group_name == name
                    for _ in range(weight)
                ],
                edge / 4,
            ),
        )
        for name in sorted(set(names))
        for edge in range(5)
    ]
    assert (
        to_sorted_rows(
            quartile_edges(counts_df, ["name"]), "name", "edge", "edge_value"
        )
        == expected
    )


@pytest.mark.parametrize("keys", [[], ["name"]])
def test_ranks_are_consecutive_across_partitions(spark, as_if_large, keys):
    df = spark.range(3000).select(
        when(col("id") < 2000, "hot").otherwise("rest").alias("name"), "id"
    )
    ranked_rows = to_sorted_rows(
        rank_rows(df, [desc("id")], keys), "id", "rank", "group_size"
    )
    groups = [range(2000), range(2000, 3000)] if keys else [range(3000)]
    assert ranked_rows == [
        (row_id, group.stop - row_id, len(group))
        for group in groups
        for row_id in group
    ]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (
            [1, 2, 3, 10, None],
            (4, 4, np.std([1, 2, 3, 10], ddof=1), 1, 1.75, 2.5, 4.75, 10),
        ),
        ([7], (1, 7, None, 7, 7, 7, 7, 7)),
        ([0.1, 0.1, 0.1], (3, 0.1, 0, 0.1, 0.1, 0.1, 0.1, 0.1)),
    ],
)
def test_describe(spark, values, expected):
    assert to_sorted_rows(describe(make_value_counts(spark, values))) == [
        pytest.approx(expected)
    ]


def test_stddev_is_numerically_stable_for_large_close_values(spark):
    assert (
        describe(make_value_counts(spark, [10**14 + offset for offset in (0, 1, 2)]))
        .first()
        .std_value
        == 1
    )


def test_histogram_keeps_empty_bins_and_includes_maximum_in_last_bin(spark):
    assert to_sorted_rows(histogram(make_value_counts(spark, [1, 2, 3, 10]), 3)) == [
        (1, 1, 4, 3),
        (2, 4, 7, 0),
        (3, 7, 10, 1),
    ]


def test_histogram_assigns_edge_values_to_upper_bin(spark):
    edge_values = [Decimal("0.07") * step - 1 for step in range(61)]
    assert [
        row[3]
        for row in to_sorted_rows(histogram(make_value_counts(spark, edge_values), 60))
    ] == [1] * 59 + [2]


def test_histogram_pads_range_for_constant_values(spark):
    assert to_sorted_rows(histogram(make_value_counts(spark, [3.0, 3.0]), 2)) == [
        (1, 2.5, 3, 0),
        (2, 3, 3.5, 2),
    ]


def test_log_scale_drops_values_outside_log1p_domain(spark):
    assert to_sorted_rows(
        to_log_scale(make_value_counts(spark, [-5.0, -1.0, 0.0, 0.0]))
    ) == [(0, 2)]


def test_missing_value_percentages_round_half_to_even(spark):
    null_counts = {"one": 1, "two": 2, "six": 6, "none": 0}
    columns = [
        when(col("id") >= count, "NA").alias(name)
        for name, count in null_counts.items()
    ]
    df = spark.range(40_000).select(*columns)
    expected = [
        ("none", 0, 0, False),
        ("one", 1, 0, True),
        ("six", 6, 0.02, True),
        ("two", 2, 0, True),
    ]
    assert to_sorted_rows(count_missing_values(df)) == expected


def test_autocorrelation_differs_from_pairwise_lag_correlation(spark):
    trend_df = shops.make_series(spark, range(1, 41))
    acf_by_lag = dict(
        to_sorted_rows(
            correlation.autocorrelation(trend_df), "lag_days", "autocorrelation"
        )
    )
    assert (
        len(acf_by_lag),
        acf_by_lag[1],
        acf_by_lag[7],
        acf_by_lag[40],
    ) == pytest.approx((40, 0.925, 0.485507, 0), abs=1e-6)
    assert to_sorted_rows(correlation.lag_correlation(trend_df, lags=[7, 39])) == [
        (7, 33, pytest.approx(1)),
        (39, 1, None),
    ]


def test_correlations_are_null_for_constant_series(spark):
    constant_df = (
        shops.make_series(spark, [0.1] * 9)
        .withColumn("rising", dayofmonth("date"))
        .repartition(4)
    )
    assert to_sorted_rows(
        correlation.autocorrelation(constant_df, max_lag=2), "autocorrelation"
    ) == [(None,), (None,)]
    assert to_sorted_rows(correlation.target_correlations(constant_df, ["rising"])) == [
        ("rising", 9, None)
    ]
    assert to_sorted_rows(
        correlation.correlation_matrix(constant_df, ["rising", "revenue"])
    ) == [("revenue", "rising", None)]
