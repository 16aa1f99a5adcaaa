"""Estimators that are fitted to the readings by distributed aggregation."""
