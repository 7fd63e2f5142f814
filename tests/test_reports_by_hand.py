"""Test reports on small synthetic inputs against hand-computed values, covering ties, empty months and zero divisors."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from salescast.forecasting.scaling import standardize
from salescast.forecasting.splits import holdout
from salescast.functions.money import TOTAL_TYPE, cast_totals_to_double
from salescast.operators import (
    audits,
    cohorts,
    order_grain,
    revenue,
    seasonality,
    segments,
)
from salescast.sources.tables import read_shop_tables
from tests import shops
from tests.comparison import to_sorted_rows

JAN, FEB, MAR, APR = (date(2018, month, 1) for month in range(1, 5))


def assert_rows(actual_df, expected):
    assert to_sorted_rows(cast_totals_to_double(actual_df)) == list(
        map(pytest.approx, expected)
    )


def make_sales(spark, payments, **columns):
    return shops.make_df(spark, payment_value=list(map(Decimal, payments)), **columns)


def make_daily_series(spark, start_date, revenues):
    return shops.make_series(spark, revenues, start_date).selectExpr(
        "date", f"CAST(revenue AS {TOTAL_TYPE}) AS revenue"
    )


@pytest.fixture(scope="module")
def black_friday_week(spark):
    """Return daily revenue from Thursday 23 November to Friday 1 December 2017."""
    return make_daily_series(
        spark, date(2017, 11, 23), [10, 100, 0, 6, 20, 10, 0, 14, 20]
    )


def test_calendar_averages_include_days_without_sales(black_friday_week):
    assert_rows(
        seasonality.month_of_year_average(black_friday_week),
        [(11, "Nov", 8, 20), (12, "Dec", 1, 20)],
    )
    assert_rows(
        seasonality.weekend_average(black_friday_week),
        [(0, "Weekday", 7, 174 / 7), (1, "Weekend", 2, 3)],
    )
    assert_rows(seasonality.holiday_uplift(black_friday_week), [(1, 8, 100, 10, 900)])


def test_every_holiday_is_listed_with_adjacent_day_revenue(black_friday_week):
    holidays_df = seasonality.revenue_around_holidays(black_friday_week)
    assert holidays_df.count() == 27
    assert_rows(
        holidays_df.dropna(thresh=3),
        [(date(2017, 11, 24), "black_friday", 100, 10, 0, 5)],
    )


def test_calendar_effects_are_null_for_missing_days_or_zero_divisor(spark):
    friday_to_tuesday_df = make_daily_series(spark, date(2017, 12, 29), [8, 1, 3, 7, 0])
    assert_rows(
        seasonality.yearly_calendar_effects(friday_to_tuesday_df),
        [(2017, 8, 2, -75, 4, None, None), (2018, 3.5, None, None, 0, 7, None)],
    )
    assert_rows(
        seasonality.holiday_uplift(make_daily_series(spark, JAN, [7, 0])),
        [(1, 1, 7, 0, None)],
    )


def test_peak_month_breaks_ties_by_earliest_and_ignores_empty_months(spark):
    facts_df = make_sales(
        spark,
        [5, 4, 5, -4, -7, 99],
        date=[JAN, MAR, MAR, MAR, APR, None],
        product_id=list("aaabbb"),
    )
    assert_rows(
        revenue.monthly_revenue(facts_df),
        [(JAN, 5, True), (MAR, 5, False), (APR, -7, False)],
    )
    assert_rows(
        revenue.peak_months(facts_df, ["product_id"]),
        [("a", MAR, 9, 2, 14), ("b", MAR, -4, 2, -11)],
    )
    assert_rows(revenue.peak_months(facts_df), [(JAN, 5, 3, 3)])


def test_weekday_reports_map_numbers_to_names_and_distinguish_zero_from_null(spark):
    facts_df = make_sales(
        spark, [5, -5, 2_500_000, 9], date=[FEB, MAR, APR, None], hour=[0, 0, 23, None]
    )
    assert_rows(
        revenue.weekday_revenue(facts_df),
        [(3, "Thu", 0, 0), (6, "Sun", 2_500_000, 2.5)],
    )
    assert_rows(
        revenue.weekday_hour_matrix(facts_df),
        [(3, "Thu", 0, *[None] * 23), (6, "Sun", *[None] * 23, 2_500_000)],
    )


def test_top_categories_break_ties_by_name_and_report_share_of_all_categories(spark):
    facts_df = make_sales(
        spark,
        [40, 40, 20, 900, 3, -3],
        date=[JAN] * 6,
        state=list("XXXXYY"),
        category_en=[*"aZc", None, *"ab"],
    )
    assert_rows(
        revenue.monthly_top_categories(facts_df, ["state"], top=2).drop("month_start"),
        [
            ("X", "Z", 1, 40, 40),
            ("X", "a", 2, 40, 40),
            ("Y", "a", 1, 3, None),
            ("Y", "b", 2, -3, None),
        ],
    )


def test_revenue_allocated_to_uncategorized_items_is_not_reported(spark):
    facts_df = make_sales(
        spark,
        [100] * 4 + [7],
        order_id=[1, 1, 1, 1, 2],
        category_en=["a", "a", "b", None, "a"],
    )
    assert_rows(
        order_grain.allocate_category_revenue(facts_df),
        [("a", 2, 57, 207), ("b", 1, 25, 100)],
    )


def test_monthly_churn_handles_empty_month(spark):
    facts_df = shops.make_df(
        spark,
        customer_id=list("aababd"),
        order_id=range(6),
        date=[JAN, JAN, JAN, FEB, APR, APR],
    )
    assert_rows(
        cohorts.monthly_churn(cohorts.customer_months(facts_df)),
        [
            (JAN, 2, 2, 0, 0, 0, None),
            (FEB, 1, 0, 1, 0, 1, 50),
            (MAR, 0, 0, 0, 0, 1, 100),
            (APR, 2, 1, 0, 1, 0, None),
        ],
    )


def test_null_join_keys_neither_match_nor_count_as_duplicates(spark, tmp_path):
    rows_by_table = {
        "shop_orders": [
            shops.make_order("o1", "c1", None),
            shops.make_order("o1", None, None),
            shops.make_order("o2", None, None),
        ],
        "order_items": [("o1", "p1", 1, 0)] * 3 + [("O2", None, 1, 0)],
        "products": [("p1", None), ("p2", "jogos")],
        "shop_customers": [("c1", None, None), (None, None, None)],
    }
    assert to_sorted_rows(
        audits.audit_join_keys(
            read_shop_tables(spark, shops.write_shop(tmp_path, rows_by_table))
        )
    ) == [
        ("items_products", 4, 2, 1, 1, 1, 0, 3),
        ("orders_customers", 3, 2, 2, 1, 0, 0, 1),
        ("orders_items", 3, 4, 1, 1, 1, 1, 6),
        ("orders_payments", 3, 0, 3, 0, 1, 0, 0),
        ("products_translation", 2, 0, 2, 0, 0, 0, 0),
    ]


def test_standardize_uses_only_training_statistics(spark):
    df = shops.make_df(
        spark, date=[JAN, FEB, MAR], varying=[1, 5, 103], constant=[4, 4, 9]
    )
    scaled_df = standardize(holdout(df, 1), ["varying", "constant"]).select(
        "date", "role", "varying", "constant"
    )
    assert_rows(
        scaled_df, [(JAN, "train", -1, 0), (FEB, "train", 1, 0), (MAR, "test", 50, 5)]
    )


def test_segment_reports_break_ties_by_name_and_id(spark):
    customers_df = shops.make_df(
        spark,
        customer_id=["b", "a", "c", "d", "e"],
        segment=["Loyal", "Loyal", "Lost", "Lost", "Recent"],
        recency=[1] * 5,
        frequency=[2, 1, 1, 1, 3],
        monetary=list(map(Decimal, [10, 10, 4, -4, 20])),
        m_score=[3, 3, 1, 1, 4],
    )
    assert_rows(
        segments.segment_summary(customers_df),
        [("Lost", 2, 0, 1, 1), ("Loyal", 2, 20, 2, 2), ("Recent", 1, 20, 3, 3)],
    )
    ranks = to_sorted_rows(
        segments.rank_within_segments(customers_df), "customer_id", "value_rank"
    )
    assert dict(ranks) == {"a": 1, "b": 2, "c": 1, "d": 2, "e": 1}
    assert_rows(
        segments.monetary_quartile_revenue(customers_df),
        [(1, 2, 0, 0, 0, None), (3, 2, 1, 20, 50, None), (4, 1, 1, 20, 50, None)],
    )


@pytest.fixture(scope="module")
def four_customers(spark):
    """Return sales with current RFM scores of 4-4-4 for ``a``, 1-1-1 for ``b``, 2-2-2 for ``c`` and 3-3-3 for ``d``.

    Customer ``b`` purchased exactly 90 days before the latest sale.
    """
    order_dates = [JAN, APR + timedelta(days=1), JAN + timedelta(days=1), MAR, APR]
    return make_sales(
        spark,
        [10, 90, 20, 30, 40],
        customer_id=list("aabcd"),
        order_id=range(5),
        date=order_dates,
    )


def test_retention_counts_only_cohorts_old_enough_for_each_month_offset(four_customers):
    champions_curve = [(0, 2, 2, 100), (1, 1, 0, 0), (2, 1, 0, 0), (3, 1, 1, 100)]
    churned_curve = [(0, 1, 1, 100), (1, 1, 0, 0), (2, 1, 0, 0), (3, 1, 0, 0)]
    curves = {
        "Champions": champions_curve,
        "Lost": churned_curve,
        "Needs Attention": churned_curve[:2],
    }
    expected = [
        (segment, *point) for segment, points in curves.items() for point in points
    ]
    assert_rows(segments.segment_retention(four_customers), expected)


def test_segment_migration_includes_purchase_on_90_day_cutoff_in_prior_snapshot(
    four_customers,
):
    transitions = [("Champions", "Lost", 1, 0), ("Lost", "Champions", 1, 90)]
    new_customers = [("New", "Champions", 1, 40), ("New", "Needs Attention", 1, 30)]
    assert_rows(segments.segment_migration(four_customers), transitions + new_customers)
