"""Default job parameters. Datetimes are timezone-naive UTC, like every timestamp in the tables."""

from datetime import datetime

# Start of the reporting period. Older operational records are not extracted.
CUTOFF = datetime(2026, 3, 22)

# Assumed extraction time for a folder of table snapshots. Scheduled runs pass their own run time.
SNAPSHOT_TIME = datetime(2026, 5, 18, 9)

# Time of the latest month-end accounting close.
BOOKS_CLOSED_AT = datetime(2026, 5, 1)

# Models train on records before this time and score later ones.
TRAINING_END = datetime(2026, 5, 4)

# Local time zone for riders, crews and dashboards.
LOCAL_ZONE = "Africa/Kampala"

# Tariff currency, and the default for payments with no currency.
HOME_CURRENCY = "UGX"
