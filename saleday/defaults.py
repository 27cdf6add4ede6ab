"""Default job parameters.

No job reads the wall clock: "now" is always an argument, so every run is reproducible.
"""

from datetime import date, datetime, timedelta

# How far the latest complete daily snapshots lag behind today.
CATALOGUE_LAG = timedelta(days=2)
SHOP_LAG = timedelta(days=1)

NOW = datetime(2024, 11, 1, 9, 0)
TODAY = NOW.date()
CATALOGUE_DAY = TODAY - CATALOGUE_LAG

CAMPAIGN_DATE = date(2024, 11, 11)
PREVIOUS_CAMPAIGN_DATE = date(2024, 10, 10)

PLATFORM_USER = "lead@staff.example"
CATEGORY_USER = "mixed@staff.example"

# Bucket count for tables bucketed by variant. Aim for about 1 GB per bucket.
VARIANT_BUCKETS = 16
