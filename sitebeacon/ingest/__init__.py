"""Validating, merging and comparing loads from the source systems."""
