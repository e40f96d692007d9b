"""Predictive models trained on historical operational data."""
