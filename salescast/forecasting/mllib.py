"""Forecaster wrappers for MLlib regressors, with reproducible training."""

import math
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salescast.forecasting.base import Forecaster
from salescast.functions.columns import as_double
from salescast.operators.features import MODEL_FEATURES, TARGET
from salescast.runtime import checkpoint

SEED = 42

# Each task keeps split statistics for every active tree node, so it needs many rows to amortise that overhead.
ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class FittedRegressor:
    """An MLlib model fitted on ``features``, with ``offset`` added to its predictions."""

    model: Transformer
    features: Sequence[str]
    offset: float = 0.0

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        predictions = self.model.transform(_assemble_features(df, self.features))
        return predictions.select(
            *df.columns, (col("prediction") + self.offset).alias("prediction")
        )

    def importances(self) -> dict[str, float]:
        """Return normalised impurity-based feature importances. All values are 0 if no tree has a split."""
        return dict(
            zip(self.features, self.model.featureImportances.toArray().tolist())
        )


@dataclass(frozen=True, kw_only=True)
class MLlibForecaster(Forecaster):
    """Fits an MLlib estimator on data that is deterministically partitioned and sorted by value.

    MLlib samples by partition and row position. This layout makes sampling independent of input order,
    cluster size and rows outside the training set.

    ``passed_on`` lists passthrough columns that the estimator reads, such as sample weights.
    """

    features: tuple[str, ...] = MODEL_FEATURES
    target: str = TARGET
    passed_on: tuple[str, ...] = ()
    fewest_tasks: ClassVar[int] = 1

    @abstractmethod
    def new_estimator(self) -> Estimator:
        """Create an estimator for a single fit. Folds are fitted concurrently and must not share an instance."""

    def fit(self, df: DataFrame) -> FittedRegressor:
        """Fit a model on a feature matrix, dropping rows with missing values."""
        examples = df.select(
            *self.features, as_double(self.target).alias("label"), *self.passed_on
        ).dropna()
        columns = examples.columns
        row_count = examples.count()
        if row_count == 0:
            raise ValueError(
                "There are no rows with complete features to fit a model on."
            )
        num_partitions = max(math.ceil(row_count / ROWS_PER_TASK), self.fewest_tasks)
        partitioned_df = examples.repartition(
            num_partitions, *columns
        ).sortWithinPartitions(*columns)
        train_df = checkpoint(
            _assemble_features(partitioned_df, self.features).select(
                "features", "label", *self.passed_on
            )
        )
        return FittedRegressor(self.new_estimator().fit(train_df), self.features)


@dataclass(frozen=True)
class Regressor(MLlibForecaster):
    """Wraps any MLlib estimator or pipeline that reads ``features`` and ``label`` and adds ``prediction``."""

    estimator: Estimator

    def new_estimator(self) -> Estimator:
        """Return a copy of the wrapped estimator."""
        return self.estimator.copy()


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)
