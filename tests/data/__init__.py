"""Synthetic company datasets for the tests."""
