"""Default dates for job parameters. No job reads the system clock, so runs are reproducible."""

from datetime import date

RUN_DATE = date(2025, 6, 30)
HISTORY_START = date(2022, 1, 1)
PREVIOUS_LOAD = date(2025, 6, 23)
FULL_LOADS = (date(2025, 6, 16), PREVIOUS_LOAD, RUN_DATE)
TRAINING_CUTOFF = date(2025, 1, 1)
