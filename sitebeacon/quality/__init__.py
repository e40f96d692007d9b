"""Audits of the sources, and reconciliations of the reporting tables against them."""
