"""Model interfaces for backtesting and a seasonal naive baseline."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from salescast.forecasting.splits import TimeSplit
from salescast.operators.features import MODEL_FEATURES
from salescast.operators.joins import union_all
from salescast.runtime import checkpoint, run_concurrently


class Model(Protocol):
    """Interface for a fitted model, such as an MLlib model."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""


class Forecaster(ABC):
    """Base class for a model type and its hyperparameters. Backtests and holdout evaluation only require ``fit``.

    Jobs compute the lag and rolling-window columns listed in ``features``.
    """

    features: tuple[str, ...] = MODEL_FEATURES

    @abstractmethod
    def fit(self, df: DataFrame) -> Model:
        """Fit a model on a feature matrix."""

    def backtest(self, split: TimeSplit, with_training: bool = False) -> DataFrame:
        """Refit on each fold and predict its test rows, plus its training rows if ``with_training`` is set.

        Returns the split's columns plus ``fold``, ``role`` and ``prediction``. Folds run concurrently.
        """
        if split.keys:
            raise ValueError(
                f"{type(self).__name__} fits one model for all series; split the rows without keys."
            )
        eval_df = split.rows_by_fold() if with_training else split.test_rows()

        def predict_fold(fold: int) -> DataFrame:
            return checkpoint(
                self.fit(split.training_rows(fold)).transform(
                    eval_df.filter(col("fold") == fold)
                )
            )

        fold_jobs = [partial(predict_fold, fold) for fold in range(1, split.folds + 1)]
        return union_all(run_concurrently(split.rows.sparkSession, fold_jobs))


@dataclass(frozen=True)
class SeasonalBaseline(Forecaster):
    """Seasonal naive forecaster that predicts a lagged value, by default the revenue from seven days earlier."""

    feature: str = "lag_7"

    def fit(self, df: DataFrame) -> "SeasonalBaseline":
        """Return ``self``, as the baseline requires no training."""
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the lagged revenue as ``prediction``, dropping rows where it is null."""
        return df.filter(isnotnull(self.feature)).withColumn(
            "prediction", col(self.feature)
        )

    def backtest(self, split: TimeSplit, with_training: bool = False) -> DataFrame:
        """Generate predictions for all folds at once."""
        return self.transform(
            split.rows_by_fold() if with_training else split.test_rows()
        )
