"""Analyses of trial sites: start-up milestones, investigators and facilities."""
