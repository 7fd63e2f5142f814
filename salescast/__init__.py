"""Revenue reporting, customer segmentation and sales forecasting for order data, on Spark.

Exports the public API for building segments and forecasts from raw tables. End-to-end jobs are in ``salescast.plans``.
"""

from salescast.forecasting.base import Forecaster, SeasonalBaseline
from salescast.forecasting.boosting import GradientBoosting
from salescast.forecasting.evaluation import score, score_folds, summarize_folds
from salescast.forecasting.forest import RandomForest
from salescast.forecasting.mllib import Regressor
from salescast.forecasting.recursive import fit_and_forecast
from salescast.forecasting.ridge import Ridge, RidgeModel
from salescast.forecasting.splits import expanding_folds, holdout
from salescast.functions.holidays import holiday_calendar
from salescast.operators.cohorts import customer_months, retention_matrix
from salescast.operators.facts import item_facts, order_facts
from salescast.operators.features import MODEL_FEATURES, TARGET, feature_matrix
from salescast.operators.rfm import rfm_table
from salescast.operators.series import daily_series, daily_totals
from salescast.runtime import checkpoint
from salescast.session import build_session
from salescast.sources.tables import ShopTables, read_shop_tables

__version__ = "0.2.0"

__all__ = [
    "MODEL_FEATURES",
    "TARGET",
    "Forecaster",
    "GradientBoosting",
    "RandomForest",
    "Regressor",
    "Ridge",
    "RidgeModel",
    "SeasonalBaseline",
    "ShopTables",
    "build_session",
    "checkpoint",
    "customer_months",
    "daily_series",
    "daily_totals",
    "expanding_folds",
    "feature_matrix",
    "fit_and_forecast",
    "holdout",
    "holiday_calendar",
    "item_facts",
    "order_facts",
    "read_shop_tables",
    "retention_matrix",
    "rfm_table",
    "score",
    "score_folds",
    "summarize_folds",
]
