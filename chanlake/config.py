"""Run-time parameters shared by the warehouse jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

# The clock date checks compare against when no other time is given.
DEFAULT_NOW = datetime(2025, 1, 1, tzinfo=timezone.utc)

# Row limits of the analytical queries: defaults and the largest allowed value.
DEFAULT_RECENT_LIMIT = 10
DEFAULT_CHANNEL_LIMIT = 20
DEFAULT_DETECTIONS_LIMIT = 10
DEFAULT_TOP_VIEWED_LIMIT = 10
SEARCH_LIMIT = 50
MAX_LIMIT = 100

# Messages fetched per channel by one scrape run.
SCRAPE_BATCH = 500

# Channel types accepted by the dimension check.
CHANNEL_TYPES = ("Medical", "Cosmetics", "Pharmaceutical", "Other")

# Image categories, from the detected classes of a photo.
PROMOTIONAL = "promotional"
PRODUCT_DISPLAY = "product_display"
UNCLEAR = "unclear"
PERSON_CLASS = "person"
NO_DETECTION_CLASS = "none"


@dataclass(frozen=True)
class WarehouseConfig:
    """Parameters of a warehouse run.

    now: the instant that date checks compare against.
    max_limit: the largest row limit an analytical query accepts.
    """

    now: datetime = DEFAULT_NOW
    max_limit: int = MAX_LIMIT


def check_limit(n: int, max_limit: int = MAX_LIMIT) -> int:
    """Validate a requested row limit: 0 to max_limit inclusive."""
    if isinstance(n, bool) or not isinstance(n, int):
        raise TypeError(f"row limit must be an int, got {type(n).__name__}")
    if n < 0 or n > max_limit:
        raise ValueError(f"row limit {n} outside 0..{max_limit}")
    return n
