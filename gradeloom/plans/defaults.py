"""Defaults that make plan results reproducible. The CLI always requires an explicit run date."""

from datetime import date, datetime

RUN_DATE = date(2026, 7, 1)
# Cutoff for plans that ingest a feed in two batches: rows submitted before it go in the first batch.
SECOND_DELIVERY_START = datetime(2026, 1, 1)
SEED = 42
ACHIEVER_MIN_AVERAGE = 45.0
