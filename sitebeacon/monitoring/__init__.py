"""Analyses of monitoring visits and their reports (MVRs)."""
