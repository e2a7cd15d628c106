"""Constants of the data model and the jobs' default parameters."""

from typing import NamedTuple

# Index code preferred when a response hour carries several indexes (case-sensitive).
PREFERRED_CODE = "uAQI"

# A value at or above this threshold counts as an excellent hour for ``share_ge80``.
EXCELLENT_THRESHOLD = 80

# Air is poor below this value, the middle of the map's colour scale.
POOR_AIR_BELOW = 50

# Places with fewer values than this are down-ranked by ``LOW_CONFIDENCE_PENALTY``.
CONFIDENCE_MIN_POINTS = 100
LOW_CONFIDENCE_PENALTY = 10**11

# A place-page with at least this many stored rows is complete and skipped by a backfill.
COMPLETE_PAGE_ROWS = 150

# Weekly rotation: the grid is split into this many groups by line position.
ROTATION_GROUPS = 4

# Weekly request window: ``WINDOW_DAYS`` days ending at month end 23:59:59 UTC.
WINDOW_DAYS = 7

# Backfill pages are this many days long, starting on the 1st of the month.
PAGE_DAYS = 7

# Pending backfill requests are handed to the lookup in batches of this size.
REQUEST_BATCH_SIZE = 1000

# Coordinates are normalised to this many decimals for completeness checks.
COORD_DECIMALS = 5

# Geohash length of the statistics table.
GEOHASH_LENGTH = 7

# Published document version string.
DOCUMENT_VERSION = "1.1.0-ranked"

# Label of the all-time timeframe; month labels sort before it.
ALL_TIME = "All Time"

# Share of places shown on the map by default, in percent.
DEFAULT_TOP_PERCENT = 25

# Zoom levels of the map's tiles, from its first view to its view of a pin, and the places a tile
# lists below the last of them.
TILE_ZOOMS = (8, 12)
PLACES_PER_TILE = 100

# Places at most this far apart belong to one area.
AREA_LINK_KM = 1.0

# HTTP statuses of a lookup that are retried.
RETRYABLE_STATUSES = (429, 503, 504)


class RetryPolicy(NamedTuple):
    """Attempts of a lookup, and the shortest and longest back-off between them in seconds."""

    attempts: int
    first_delay: float
    longest_delay: float


WEEKLY_RETRIES = RetryPolicy(5, 1.0, 30.0)
BACKFILL_RETRIES = RetryPolicy(10, 5.0, 120.0)

# Tasks that requests are dealt to, and requests a task has under way at once.
LOOKUP_TASKS = 64
LOOKUPS_AT_ONCE = 16

# Folder of the raw response archive inside the object store.
ARCHIVE_ROOT = "raw_responses/"

# Key columns of the readings table.
PLACE = ("latitude", "longitude")
KEY = ("latitude", "longitude", "datetime")

# Broadcast a side of a join only when its row count is proven to be at most this. The
# broadcast sides are keys or names (tens of bytes a row), so this bounds each copy near 100 MB.
BROADCAST_ROW_LIMIT = 1_000_000
