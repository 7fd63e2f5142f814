"""Three end-to-end analysis jobs. Each joins the raw tables once and writes its tables and reports to a directory."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, lpad

from salescast.forecasting import evaluation
from salescast.forecasting.base import Forecaster, SeasonalBaseline
from salescast.forecasting.boosting import GradientBoosting
from salescast.forecasting.forest import RandomForest
from salescast.forecasting.ridge import Ridge
from salescast.forecasting.splits import FOLDS, expanding_folds, holdout
from salescast.functions.columns import ColumnOrName, as_column, as_double
from salescast.functions.dates import month_label
from salescast.operators import (
    correlation,
    distributions,
    features,
    profiling,
    revenue,
    rfm,
    seasonality,
    segments,
)
from salescast.operators.distributions import PAYMENT_BINS
from salescast.operators.facts import revenue_by
from salescast.operators.joins import union_with_label
from salescast.operators.series import daily_series, summarize_series
from salescast.plans.inputs import (
    has_stored_facts,
    read_item_facts,
    read_order_facts,
    read_reusable_features,
)
from salescast.plans.linear_models import TEST_DAYS
from salescast.runtime import checkpoint, run_concurrently
from salescast.sources.outputs import OutputFolder

BASELINE_NAME = "Baseline (lag_7)"
MODEL_NAMES = ("Linear Regression (Ridge)", "Random Forest", "Gradient Boosting")


def revenue_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exploratory revenue reports and return their key metrics by report and label."""
    output = OutputFolder(spark, output_dir)
    master = read_item_facts(spark, data_dir)
    if not has_stored_facts(spark, data_dir):
        master = output.write("master_table", master)
    summaries = revenue_by(master, "date", "hour"), distributions.payment_counts(master)
    hourly_revenue, payments = run_concurrently(
        spark, [partial(checkpoint, summary) for summary in summaries]
    )
    statistics, histogram, log_histogram = run_concurrently(
        spark,
        [
            partial(distributions.describe, payments),
            partial(distributions.histogram, payments, PAYMENT_BINS),
            partial(
                distributions.histogram,
                distributions.to_log_scale(payments),
                PAYMENT_BINS,
            ),
        ],
    )
    reports = output.report(
        master_overview=profiling.summarize_facts(master),
        missing_values=profiling.count_missing_values(master),
        payment_statistics=statistics,
        payment_histogram=histogram,
        payment_log_histogram=log_histogram,
        daily_summary=summarize_series(daily_series(hourly_revenue)),
        monthly_revenue=revenue.monthly_revenue(hourly_revenue),
        weekday_revenue=revenue.weekday_revenue(hourly_revenue),
        weekday_hour_revenue=revenue.weekday_hour_matrix(hourly_revenue),
        top_categories=revenue.top_categories(revenue.category_revenue(master)),
    )
    count_columns = dict(
        rows="row_count",
        orders="order_count",
        customers="customer_count",
        categories="category_count",
    )
    day_and_hour = concat_ws(" ", "day_name", lpad(col("hour").cast("string"), 2, "0"))
    monthly_revenue = reports["monthly_revenue"]
    metrics = {
        "overview": _metrics_from_columns(reports["master_overview"], count_columns),
        "monthly": _metrics_from_rows(
            monthly_revenue, month_label("month_start"), "revenue"
        ),
        "peak_month": _metrics_from_rows(
            monthly_revenue.filter("is_peak"), month_label("month_start"), "revenue"
        ),
        "weekday": _metrics_from_rows(
            reports["weekday_revenue"], "day_name", "revenue"
        ),
        "weekday_hour": _metrics_from_rows(
            revenue.weekday_hour_totals(hourly_revenue), day_and_hour, "revenue"
        ),
        "top_category": _metrics_from_rows(
            reports["top_categories"], "category_en", "revenue"
        ),
    }
    return union_with_label("report", metrics)


def feature_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature, seasonality and customer segment reports and return their key metrics."""
    purchases = segments.materialize_purchases(read_order_facts(spark, data_dir))
    series, customers = run_concurrently(
        spark,
        [lambda: checkpoint(daily_series(purchases)), lambda: rfm.rfm_table(purchases)],
    )
    output = OutputFolder(spark, output_dir)
    matrix = output.write_all(
        feature_matrix=features.feature_matrix(series),
        rfm_table=customers,
        segment_points=segments.segment_points(customers),
    )["feature_matrix"]
    reports = output.report(
        feature_summary=features.summarize_matrix(matrix),
        autocorrelation=correlation.autocorrelation(series),
        lag_correlation=correlation.lag_correlation(series),
        month_of_year_average=seasonality.month_of_year_average(series),
        weekend_average=seasonality.weekend_average(series),
        holiday_uplift=seasonality.holiday_uplift(series),
        target_correlations=correlation.ranked_target_correlations(matrix),
        correlation_matrix=correlation.correlation_matrix(matrix),
        segment_summary=segments.segment_summary(customers),
    )
    uplift_columns = {
        name: name for name in ("normal_mean", "holiday_mean", "uplift_pct")
    }
    metrics = {
        "autocorrelation": _metrics_from_rows(
            reports["autocorrelation"], "lag_days", "autocorrelation"
        ),
        "lag_correlation": _metrics_from_rows(
            reports["lag_correlation"], concat(lit("lag_"), "lag_days"), "correlation"
        ),
        "month_of_year_average": _metrics_from_rows(
            reports["month_of_year_average"], "month_name", "mean_revenue"
        ),
        "weekend_average": _metrics_from_rows(
            reports["weekend_average"], "day_type", "mean_revenue"
        ),
        "holiday_uplift": _metrics_from_columns(
            reports["holiday_uplift"], uplift_columns
        ),
        "target_correlations": _metrics_from_rows(
            reports["target_correlations"], "feature", "correlation"
        ),
        "segment_customers": _metrics_from_rows(
            reports["segment_summary"], "segment", "customers"
        ),
        "segment_revenue": _metrics_from_rows(
            reports["segment_summary"], "segment", "revenue"
        ),
        "feature_matrix": _metrics_from_columns(
            reports["feature_summary"], {"rows": "row_count", "columns": "column_count"}
        ),
    }
    return union_with_label("report", metrics)


def model_evaluation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = FOLDS,
    test_days: int = TEST_DAYS,
    candidates: Mapping[str, Forecaster] | None = None,
    holdout_model: Forecaster | None = None,
    ridge: Ridge = Ridge(),
    forest: RandomForest = RandomForest(),
    boosting: GradientBoosting = GradientBoosting(),
) -> DataFrame:
    """Backtest the candidate models, write evaluation reports and return the model comparison.

    ``candidates`` defaults to ``ridge``, ``forest`` and ``boosting``. Holdout evaluation uses ``holdout_model``,
    which defaults to ``forest``. Feature importances and residuals always come from ``forest``.

    The baseline needs no training, so it is scored on all days; ``cv_summary`` scores it on the test days only.
    """
    candidates = candidates or dict(zip(MODEL_NAMES, (ridge, forest, boosting)))
    holdout_model = holdout_model or forest
    required_features = [
        name
        for model in (*candidates.values(), holdout_model, forest)
        for name in model.features
    ]
    matrix = read_reusable_features(spark, data_dir, features=required_features)
    holdout_split = holdout(matrix, test_days)
    cv_split = expanding_folds(matrix, folds)
    holdout_predictions, fitted_forest, *backtests = run_concurrently(
        spark,
        [
            partial(holdout_model.backtest, holdout_split, with_training=True),
            partial(forest.fit, matrix),
            *(partial(model.backtest, cv_split) for model in candidates.values()),
        ],
    )
    all_days = matrix.withColumns({"fold": lit(None).cast("int"), "role": lit("test")})
    predictions_by_model = {
        BASELINE_NAME: SeasonalBaseline().transform(all_days),
        **dict(zip(candidates, backtests)),
    }
    columns = ("fold", "role", "date", "revenue", "prediction")
    predictions = checkpoint(
        union_with_label(
            "model",
            {name: df.select(*columns) for name, df in predictions_by_model.items()},
        )
    )
    fold_scores = evaluation.score_folds(predictions, ["model"])
    residuals = checkpoint(
        evaluation.compute_residuals(fitted_forest.transform(matrix))
    )
    return OutputFolder(spark, output_dir).report(
        test_predictions=predictions.drop("role").withColumnRenamed(
            "revenue", "actual"
        ),
        fold_scores=fold_scores,
        model_comparison=evaluation.average_fold_scores(fold_scores, ["model"]),
        holdout_predictions=evaluation.predictions_with_scores(
            holdout_predictions
        ).drop("fold"),
        holdout_scores=evaluation.score_folds(holdout_predictions).drop("fold"),
        feature_importance=evaluation.rank_feature_importances(
            spark, fitted_forest.importances()
        ),
        residuals=residuals,
        residual_histogram=evaluation.residual_histogram(residuals),
    )["model_comparison"]


def _metrics_from_rows(report: DataFrame, label: ColumnOrName, value: str) -> DataFrame:
    """Return one (label, value) metric per report row."""
    return report.select(
        as_column(label).cast("string").alias("label"), as_double(value).alias("value")
    )


def _metrics_from_columns(report: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Unpivot a single-row report into one (label, value) metric per entry in ``columns``."""
    wide_metrics = report.select(
        *(as_double(column).alias(label) for label, column in columns.items())
    )
    return wide_metrics.unpivot([], None, "label", "value")
