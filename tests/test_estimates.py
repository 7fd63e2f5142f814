"""Tests that approximate results stay within their error bounds."""

from datetime import date

import pytest
from pyspark.sql.functions import col, format_string, when

from salescast.operators import rfm, sketches
from salescast.plans import customers_sql, estimates, facts_sql
from salescast.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["busy_shop", "messy_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def assert_counts_close(estimate, facts_pdf):
    assert estimate.item_rows == len(facts_pdf)
    for name in sketches.COUNTED_IDS:
        assert estimate[f"{name}_estimate"] == pytest.approx(
            facts_pdf[f"{name}_id"].nunique(), rel=0.02
        )


def assert_scores_cut_near_quartiles(scored_pdf, rank_error):
    sort_cols_by_bucket = {
        "recency_bucket": ["recency"],
        "f_score": ["frequency", "customer_id"],
        "m_score": ["monetary"],
    }
    scored_pdf, row_count = scored_pdf.assign(
        recency_bucket=5 - scored_pdf.r_score
    ), len(scored_pdf)
    for bucket_col, sort_cols in sort_cols_by_bucket.items():
        stats = scored_pdf.groupby(sort_cols)[bucket_col].agg(["min", "max", "size"])
        assert (stats["min"] == stats["max"]).all()
        assert stats["min"].is_monotonic_increasing
        for edge in (1, 2, 3):
            counts_up_to_edge = stats["size"][stats["min"] <= edge]
            assert counts_up_to_edge.sum() >= (edge / 4 - rank_error) * row_count - 1
            assert (
                counts_up_to_edge.iloc[:-1].sum()
                <= (edge / 4 + rank_error) * row_count + 1
            )


def test_monthly_sketches_merge_over_any_month_range(spark, shop, tmp_path):
    master_pdf = run_sql(shop, facts_sql.MASTER_TABLE).to_pandas().dropna(subset="date")
    expected = {
        "all": master_pdf,
        **dict(list(master_pdf.groupby(master_pdf.date.astype(str).str[:7]))),
    }
    actual = estimates.approx_monthly_overview(spark, shop, tmp_path).collect()
    assert sorted(row.month_label for row in actual) == sorted(expected)
    for row in actual:
        assert_counts_close(row, expected[row.month_label])
    since_2018_df = read_table(spark, tmp_path, "monthly_sketches").where(
        "month_start >= '2018-01-01'"
    )
    assert_counts_close(
        sketches.merge_sketches(since_2018_df).first(),
        master_pdf[master_pdf.date >= date(2018, 1, 1)],
    )


def test_payment_quartiles_are_within_rank_error(spark, shop):
    payments = dict(
        list(
            run_sql(shop, facts_sql.MASTER_TABLE)
            .to_pandas()
            .groupby("category_en")
            .payment_value
        )
    )
    actual = estimates.approx_payment_quartiles(spark, shop).collect()
    assert sorted(row.category_en for row in actual) == sorted(payments)
    for row in actual:
        values = payments[row.category_en]
        assert (row.row_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert (values < estimate).sum() <= (quantile + sketches.RANK_ERROR) * len(
                values
            ) + 1
            assert (values <= estimate).sum() >= (quantile - sketches.RANK_ERROR) * len(
                values
            ) - 1


def test_approx_rfm_has_exact_measures_and_scores_within_rank_error(spark, shop):
    rfm_table = estimates.approx_rfm_table(spark, shop).toArrow()
    assert_same_rows(
        rfm_table.select(["customer_id", *rfm.MEASURES]),
        run_sql(shop, customers_sql.RFM_BASE),
    )
    assert_scores_cut_near_quartiles(rfm_table.to_pandas(), sketches.RANK_ERROR)


def test_bin_edges_are_within_rank_error_for_ids_with_long_common_prefix(
    spark, as_if_large
):
    id_col = col("id")
    measures_df = spark.range(0, 40_000, numPartitions=7).select(
        format_string("customer-account-%012d", id_col * 7919 % 40_000).alias(
            "customer_id"
        ),
        (id_col % 365).alias("recency"),
        when(id_col % 10 == 0, 2).otherwise(1).alias("frequency"),
        when(id_col % 3 == 0, 50).otherwise(id_col % 997).alias("monetary"),
    )
    assert_scores_cut_near_quartiles(
        sketches.score_customers_approximately(measures_df, 0.005).toPandas(), 0.005
    )


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_monthly_overview,
        estimates.approx_payment_quartiles,
        estimates.approx_rfm_table,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_shop, job):
    assert job(spark, empty_shop).collect() == []
