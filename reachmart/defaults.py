"""Default reporting period for the named queries.

Jobs never read the system clock. The caller passes in the time, so every run is reproducible.
"""

from datetime import UTC, datetime

REFERENCE_TIME = datetime(2025, 4, 15, 23, 59, 59, tzinfo=UTC)
AS_OF = REFERENCE_TIME.date()

# Campaigns sent before this timestamp are excluded from the email tables.
EMAIL_CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)

# Change reports do an initial load of data pulled before this timestamp, then merge in the rest.
SECOND_LOAD_FROM = datetime(2025, 3, 1, tzinfo=UTC)
