"""Default dates for the plans, fixed so that results are reproducible."""

from datetime import date, datetime

# Date and time of the nightly run.
RUN_DATE = date(2024, 12, 10)
RUN_CLOCK = datetime(2024, 12, 10, 1)

# The last partition loaded before that run, and its scheduled merge time.
LAST_LOAD = "20241208"
LAST_MERGE_CLOCK = datetime(2024, 12, 9, 1)

# Exclusive cutoff for finalized historical data: closed months, training purchases and already indexed ids.
HISTORY_END = date(2024, 1, 1)
