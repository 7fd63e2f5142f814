"""Daily revenue forecasting models, time series splits and evaluation."""
