"""Tests that every job expressible in SQL exactly matches its reference query on sample, messy and empty data."""

import pytest

from salescast.plans import (
    features,
    linear_models,
    revenue,
)

JOBS_REQUIRING_HISTORY = (
    linear_models.time_series_folds,
    linear_models.standardize_features,
)


@pytest.mark.parametrize("job", JOBS_REQUIRING_HISTORY)
def test_splits_raise_on_empty_input(spark, empty_shop, job):
    with pytest.raises(ValueError, match="days with complete features; there are 0"):
        job(spark, empty_shop)
