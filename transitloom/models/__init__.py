"""Forecasting, imputation and clustering models for passenger counts."""
