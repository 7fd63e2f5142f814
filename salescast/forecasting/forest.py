"""Random forests on MLlib."""

from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, greatest, least

from salescast.forecasting.mllib import SEED, FittedRegressor, MLlibForecaster
from salescast.functions.columns import as_double


@dataclass(frozen=True)
class RandomForest(MLlibForecaster):
    """Averages regression trees trained on bootstrap samples, considering all features at each split."""

    trees: int = 300
    max_depth: int = 10
    min_leaf_rows: int = 5
    seed: int = SEED
    # MLlib selects splits with one task per input partition, and a forest has thousands of splits even on small data.
    fewest_tasks: ClassVar[int] = 4

    def fit(self, df: DataFrame) -> FittedRegressor:
        """Fit on the mean-centred target, so a tree with an empty bootstrap sample predicts the mean.

        The mean uses decimal arithmetic to be independent of row order, and is exact for a constant target.
        """
        target = as_double(self.target)
        mean_expr = avg(target.try_cast("decimal(30,8)")).cast("double")
        (target_mean,) = df.agg(
            least(greatest(mean_expr, F.min(target)), F.max(target))
        ).first()
        return replace(
            super().fit(df.withColumn(self.target, target - target_mean)),
            offset=target_mean,
        )

    def new_estimator(self) -> RandomForestRegressor:
        """Create a ``RandomForestRegressor`` with the configured hyperparameters."""
        return RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="all",
            cacheNodeIds=True,
            seed=self.seed,
        )
