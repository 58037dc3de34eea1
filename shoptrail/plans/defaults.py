"""Default dates and filters for queries.

The values are fixed rather than derived from the current time, so query results are reproducible.
"""

from datetime import date, datetime

from shoptrail.period import Days, Period

PERIOD = Period(datetime(2024, 7, 1), datetime(2025, 1, 1))
WHOLE_DAYS = Days(date(2024, 7, 1), date(2024, 12, 31))
CATEGORIES = ("electronics",)

REPLAY_DATE = date(2025, 1, 1)
BACKTEST_CUTOFF = datetime(2024, 11, 1)

FEATURES_BUILT_AT = datetime(2025, 1, 5)
FEATURES_REFRESHED_AT = datetime(2025, 1, 6)
