"""Defaults shared by several jobs.

Jobs take `now` as an argument instead of reading the system clock, so runs are reproducible and a retried task sees the
same timestamp as the first attempt.
"""

from datetime import date, datetime

# Snapshot time of the operational tables. All timestamps are timezone-naive.
NOW = datetime(2025, 6, 15, 12, 0, 0)

# End of the period covered by the request log.
CHANGE_LOG_END = datetime(2025, 6, 29, 12, 0, 0)

# Inclusive bounds of the warehouse date dimension.
CALENDAR_START = date(1995, 1, 1)
CALENDAR_END = date(2025, 12, 31)

# Public holidays flagged in the date dimension.
HOLIDAYS = (
    date(2025, 1, 1),
    date(2025, 1, 7),
    date(2025, 2, 23),
    date(2025, 3, 8),
    date(2025, 5, 1),
    date(2025, 5, 9),
    date(2025, 6, 12),
    date(2025, 9, 1),
    date(2025, 11, 4),
    date(2025, 12, 31),
)

# Models are trained on data before this date and evaluated on the rest.
TRAINING_CUTOFF = date(2024, 7, 1)

SEED = 7
