"""The thirteen reporting tables and the jobs that refresh them."""
