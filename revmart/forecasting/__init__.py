"""Forecasting models trained on billing and usage history."""
