"""Composite jobs: the daily batch, loading the serving store and publishing readings."""
