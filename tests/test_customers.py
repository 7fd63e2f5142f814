"""Tests for customer RFM scores, segments and cohorts."""

from collections import Counter
from datetime import date
from itertools import product

import pytest

from salescast.operators import cohorts, rfm
from salescast.plans import customers, customers_sql
from salescast.sources.tables import read_table
from tests import shops
from tests.comparison import (
    assert_same_rows,
    assert_same_table,
    to_sorted_rows,
    run_sql,
)


def test_assigns_rfm_scores_and_segments(spark):
    measures_df = shops.make_df(
        spark,
        customer_id=list("abcdefgh"),
        recency=range(1, 9),
        frequency=[5, 4, 1, 2, 3, 2, 1, 1],
        monetary=[800, 100, 200, 700, 600, 500, 300, 400],
    )
    assert to_sorted_rows(rfm.score_customers(measures_df).drop(*rfm.MEASURES)) == [
        ("a", 4, 4, 4, 12, "Champions"),
        ("b", 4, 4, 1, 9, "Loyal"),
        ("c", 3, 1, 1, 5, "Recent"),
        ("d", 3, 2, 4, 9, "Loyal"),
        ("e", 2, 3, 3, 8, "At Risk"),
        ("f", 2, 3, 3, 8, "At Risk"),
        ("g", 1, 1, 2, 4, "Lost"),
        ("h", 1, 2, 2, 5, "Needs Attention"),
    ]


def test_frequency_ties_are_broken_by_customer_id_in_native_sort_order(spark):
    measures_df = shops.make_df(
        spark,
        customer_id=[2, 9, 10, 11, 100, 101],
        recency=range(6),
        frequency=[1] * 6,
        monetary=range(6),
    )
    for scored_df in (
        rfm.score_customers(measures_df),
        rfm.rank_by_frequency(measures_df),
    ):
        assert [
            score for _, score in to_sorted_rows(scored_df, "customer_id", "f_score")
        ] == [1, 1, 2, 3, 4, 4]


def test_segments_cover_all_score_combinations(spark):
    r, f, m = zip(*product([1, 2, 3, 4], repeat=3))
    segments_df = rfm.assign_segments(
        shops.make_df(spark, r_score=r, f_score=f, m_score=m)
    )
    expected_counts = {
        "Champions": 8,
        "Loyal": 16,
        "Recent": 8,
        "At Risk": 16,
        "Lost": 4,
        "Needs Attention": 12,
    }
    assert Counter(row.segment for row in segments_df.collect()) == expected_counts


def test_duplicate_bin_edges_raise_error(spark):
    measures_df = shops.make_df(
        spark,
        customer_id=list("abcde"),
        recency=[1, 2, 3, 4, 4],
        frequency=[1] * 5,
        monetary=range(5),
    )
    with pytest.raises(ValueError, match="edges 3 and 4 of recency coincide at 4"):
        rfm.score_customers(measures_df)
    assert to_sorted_rows(
        rfm.compute_score_edges(measures_df).where("repeats_previous"),
        "measure",
        "edge",
    ) == [("recency", 4)]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            customers.rfm_by_state, customers_sql.RFM_BY_STATE, id="rfm_by_state"
        ),
        pytest.param(
            customers.segment_customer_lists,
            customers_sql.SEGMENT_CUSTOMER_LISTS,
            id="segment_lists",
        ),
    ],
)
def test_scores_match_sql_when_groups_span_many_partitions(
    spark, messy_shop, as_if_large, job, statement
):
    assert_same_table(job(spark, messy_shop), run_sql(messy_shop, statement))


def test_rerun_removes_stale_segment_assignments(
    spark, messy_shop, small_shop, tmp_path
):
    customers.segment_customer_lists(spark, messy_shop, tmp_path)
    rows = customers.segment_customer_lists(spark, small_shop, tmp_path).collect()
    assert sorted(row.customer_id for row in rows) == ["c1", "c2", "c3"]
    assert len(list(tmp_path.glob("segment_customers.parquet/segment=*"))) == len(
        {row.segment for row in rows}
    )


def test_cohort_pivot_omits_index_with_no_active_customers(spark):
    dates = [
        date(2017, *month_day)
        for month_day in ((1, 31), (2, 1), (2, 15), (1, 10), (4, 5), (2, 20))
    ]
    months_df = cohorts.customer_months(
        shops.make_df(spark, customer_id=list("aaabbc"), order_id=range(6), date=dates)
    )
    pivot_df = cohorts.pivot_cohorts(
        cohorts.retention_matrix(months_df), "retention_pct"
    )
    assert pivot_df.columns == ["cohort_month", "0", "1", "3"]
    assert to_sorted_rows(pivot_df) == [
        (date(2017, 1, 1), 100, 50, 50),
        (date(2017, 2, 1), 100, None, None),
    ]


def test_pivoted_cohort_matrices_match_long_format(spark, messy_shop, tmp_path):
    long_pdf = run_sql(messy_shop, customers_sql.COHORT_RETENTION_MATRIX).to_pandas()
    wide_pdf = (
        long_pdf.set_index(["cohort_month", "cohort_index"])
        .unstack()
        .rename(columns=str)
    )
    customers.cohort_retention_matrix(spark, messy_shop, tmp_path)
    assert_same_rows(
        read_table(spark, tmp_path, "cohort_count_matrix"),
        wide_pdf.active_customers.reset_index(),
    )
    assert_same_rows(
        read_table(spark, tmp_path, "cohort_retention_matrix"),
        wide_pdf.retention_pct.reset_index(),
    )
    assert_same_rows(
        customers.cohort_pivot(spark, messy_shop), wide_pdf.retention_pct.reset_index()
    )
