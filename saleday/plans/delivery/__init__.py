"""Report delivery jobs: request queue processing, backfill and daily refresh."""
