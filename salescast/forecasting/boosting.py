"""Stochastic gradient boosting on MLlib."""

from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressor

from salescast.forecasting.mllib import SEED, MLlibForecaster


@dataclass(frozen=True)
class GradientBoosting(MLlibForecaster):
    """Gradient-boosted shallow trees with squared-error loss, each fitted to the residuals of a random subsample.

    MLlib initialises with a full-weight first tree rather than the mean. That tree overfits outliers such as Black
    Friday, so errors on daily revenue are up to a third higher than with mean initialisation.
    """

    trees: int = 300
    learning_rate: float = 0.05
    max_depth: int = 4
    min_leaf_rows: int = 1
    subsample: float = 0.8
    seed: int = SEED

    def new_estimator(self) -> GBTRegressor:
        """Create a ``GBTRegressor``. The learning rate is halved because MLlib fits trees to twice the residual."""
        return GBTRegressor(
            maxIter=self.trees,
            stepSize=self.learning_rate / 2,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            subsamplingRate=self.subsample,
            seed=self.seed,
        )
