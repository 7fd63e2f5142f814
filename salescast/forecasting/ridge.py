"""Ridge regression on standardised features. Fits one model, or one per series, fold and alpha, in a single pass.

MLlib fits one model per pass over the data. Here each task pre-aggregates its rows into moments per series and
time block. Only the moments are shuffled, and each series' models are solved from them. A fold trains on the merged
moments of all earlier blocks, so extra folds and alphas need no extra pass. Prediction runs entirely in the JVM.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    broadcast,
    col,
    get,
    inline,
    lit,
)

from salescast.forecasting.base import Forecaster
from salescast.forecasting.moments import Moments, cumulative_moments
from salescast.forecasting.splits import TimeSplit
from salescast.functions.columns import ColumnOrName, sum_columns, as_column, as_double
from salescast.operators.features import MODEL_FEATURES, TARGET
from salescast.operators.joins import join_group_summary, broadcast_if_small
from salescast.runtime import checkpoint
from salescast.sources.schemas import to_ddl

# A task flushes its buffered moments once it holds this many, to bound memory usage.
MOMENTS_PER_TASK = 5_000

_VECTOR = "array<double>"
_MOMENT_COLUMNS = {
    "block": "int",
    "rows": "bigint",
    "means": _VECTOR,
    "scatter": _VECTOR,
}
_MODEL_COLUMNS = {
    "fold": "int",
    "alpha": "double",
    "train_rows": "bigint",
    "intercept": "double",
    "means": _VECTOR,
    "scales": _VECTOR,
    "weights": _VECTOR,
    "constant": "double",
    "slopes": _VECTOR,
}


@dataclass(frozen=True)
class RidgeModel:
    """Fitted ridge coefficients, stored as one row per series or a single row if there are no ``keys``."""

    coefficients: DataFrame
    features: tuple[str, ...]
    keys: tuple[str, ...] = ()

    def with_coefficients(self, df: DataFrame) -> DataFrame:
        """Join the coefficients required by ``linear_prediction``, dropping series that have no model."""
        return join_group_summary(
            df, self.coefficients.select(*self.keys, "constant", "slopes"), self.keys
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, dropping series that have no model."""
        return self.with_coefficients(df).select(
            *df.columns, linear_prediction(self.features).alias("prediction")
        )

    def terms(self) -> DataFrame:
        """Return one row per feature with its mean, scale and standardised weight, plus one for the intercept."""
        weights = array_append("weights", col("intercept"))
        terms = inline(
            arrays_zip(lit([*self.features, "intercept"]), "means", "scales", weights)
        )
        return self.coefficients.select(
            *self.keys, terms.alias("term", "feature_mean", "feature_scale", "weight")
        )

    def save(self, path: str) -> None:
        """Write the weights, scaling parameters and feature order to Parquet."""
        metadata = {"features": self.features, "series_keys": self.keys}
        metadata_cols = {
            name: lit(list(values)).cast("array<string>")
            for name, values in metadata.items()
        }
        self.coefficients.withColumns(metadata_cols).write.mode("overwrite").parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RidgeModel":
        """Load a model written by ``save``."""
        model_df = spark.read.parquet(path)
        metadata = model_df.select("features", "series_keys").first()
        if metadata is None:
            raise ValueError(f"{path} holds no model.")
        return cls(
            model_df.drop("features", "series_keys"),
            tuple(metadata.features),
            tuple(metadata.series_keys),
        )


@dataclass(frozen=True)
class Ridge(Forecaster):
    """Least squares with L2 penalty ``alpha`` on the weights. The intercept is not penalised.

    Features are scaled by their population standard deviation in the training set, or by 1 if constant in it.
    """

    alpha: float = 1.0
    features: tuple[str, ...] = MODEL_FEATURES
    target: str = TARGET

    def fit(self, df: DataFrame, keys: Sequence[str] = ()) -> RidgeModel:
        """Fit one model on all rows, or one per series if ``keys`` are given."""
        single_block_split = TimeSplit(df.withColumn("block", lit(0)), 1, tuple(keys))
        coefficients = checkpoint(
            self._fit_folds(single_block_split, [self.alpha]).drop("fold")
        )
        if not keys and coefficients.isEmpty():
            raise ValueError(
                "There are no rows with complete features to fit a model on."
            )
        return RidgeModel(coefficients, tuple(self.features), tuple(keys))

    def backtest(
        self,
        split: TimeSplit,
        with_training: bool = False,
        alphas: Sequence[float] = (),
    ) -> DataFrame:
        """Generate predictions per fold, for each of ``alphas`` if given. Also adds ``alpha`` and ``train_rows``."""
        eval_df = split.rows_by_fold() if with_training else split.test_rows()
        joined_df = self.with_fold_models(eval_df, split, alphas)
        return joined_df.withColumn(
            "prediction", linear_prediction(self.features)
        ).drop("constant", "slopes")

    def with_fold_models(
        self, df: DataFrame, split: TimeSplit, alphas: Sequence[float] = ()
    ) -> DataFrame:
        """Fit the models for ``split`` and join their coefficients to ``df`` on the series keys and ``fold``."""
        join_keys = [*split.keys, "fold"]
        models = self._fit_folds(split, alphas or [self.alpha])
        models = models.select(*join_keys, "alpha", "train_rows", "constant", "slopes")
        # Without keys there is one model per fold and alpha regardless of data size, so broadcasting is safe.
        return df.join(
            broadcast_if_small(models) if split.keys else broadcast(models), join_keys
        )

    def _fit_folds(self, split: TimeSplit, alphas: Sequence[float]) -> DataFrame:
        if min(alphas) <= 0:
            raise ValueError("The ridge penalty must be positive.")
        moments = _compute_block_moments(
            split.training_rows(split.folds), split.keys, [*self.features, self.target]
        )
        return _solve_folds(moments, split.keys, [float(alpha) for alpha in alphas])


def linear_prediction(features: Iterable[ColumnOrName]) -> Column:
    """Build the prediction expression for ``features``. Requires the model's ``constant`` and ``slopes`` columns."""
    slopes = col("slopes")
    return sum_columns(
        [
            col("constant"),
            *(
                get(slopes, i) * as_column(feature)
                for i, feature in enumerate(features)
            ),
        ]
    )


def _schema(df: DataFrame, keys: Sequence[str], columns: dict[str, str]) -> str:
    dtypes = dict(df.dtypes)
    return to_ddl({key: dtypes[key] for key in keys} | columns)


def _compute_block_moments(
    df: DataFrame, keys: Sequence[str], columns: list[str]
) -> DataFrame:
    """Compute per-partition partial moments of ``columns`` by series and block, skipping rows with missing values.

    The columns are passed as one array, which Arrow writes twice as fast and NumPy reads as a zero-copy matrix.
    """
    group_keys = [*keys, "block"]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments_by_key = {}

        def flush(key_schema: pa.Schema) -> pa.RecordBatch:
            counts, means, scatters = zip(*moments_by_key.values())
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(zip(*moments_by_key), key_schema)
            ]
            arrays += [counts, means, [scatter.ravel() for scatter in scatters]]
            moments_by_key.clear()
            return pa.record_batch(arrays, names=[*group_keys, *Moments._fields])

        for batch in batches:
            values = (
                batch["values"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, len(columns))
            )
            valid_indices = np.flatnonzero(~np.isnan(values).any(axis=1))
            key_batch = batch.select(group_keys).take(valid_indices)
            for key, group_indices in (
                key_batch.to_pandas().groupby(group_keys, sort=False).indices.items()
            ):
                key_tuple = key if isinstance(key, tuple) else (key,)
                moments_by_key[key_tuple] = Moments.of(
                    values[valid_indices[group_indices]]
                ).merge(moments_by_key.get(key_tuple))
            if len(moments_by_key) >= MOMENTS_PER_TASK:
                yield flush(key_batch.schema)
        if moments_by_key:
            yield flush(key_batch.schema)

    vectors = df.select(*group_keys, array(*map(as_double, columns)).alias("values"))
    return vectors.mapInArrow(aggregate_partition, _schema(df, keys, _MOMENT_COLUMNS))


def _solve_folds(
    moments: DataFrame, keys: Sequence[str], alphas: Sequence[float]
) -> DataFrame:
    """Fit one model per series, fold and alpha from the moments of all blocks before the fold.

    Each task streams through moments sorted by series, which is far cheaper than one Python UDF call per series.
    A series has at most one row per block and upstream task, regardless of how many days or products it pools.
    """

    def solve_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partials = chain.from_iterable(
            batch.itertuples(index=False, name=None) for batch in batches
        )
        models = (
            {
                **dict(zip(keys, series_key)),
                "fold": block + 1,
                **train_moments.solve_ridge(alpha),
            }
            for series_key, series_partials in groupby(
                partials, key=lambda row: row[: len(keys)]
            )
            for block, train_moments in cumulative_moments(
                row[len(keys) :] for row in series_partials
            )
            for alpha in alphas
        )
        while model_batch := list(islice(models, MOMENTS_PER_TASK)):
            yield pd.DataFrame(model_batch)

    sorted_moments = (
        moments.repartition(*keys) if keys else moments.repartition(1)
    ).sortWithinPartitions(*keys, "block")
    return sorted_moments.mapInPandas(
        solve_partition, _schema(moments, keys, _MODEL_COLUMNS)
    )
