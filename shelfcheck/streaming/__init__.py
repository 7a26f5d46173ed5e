"""Structured Streaming jobs that incrementally update a stored table as snapshots arrive.

Each function takes normalized streams, as returned by `shelfcheck.sources.parquet.read_stream`, and
a dedicated directory, and returns a `StreamJob`. Data can arrive days late and must still be included,
so no job sets a watermark, and results are independent of row order and micro-batch boundaries.

Data that grows with the number of listings is never kept in the state store. It is stored in tables with
`n_buckets` buckets (`shelfcheck.sources.keyed`), and each batch reads and rewrites only the affected buckets.
"""

from shelfcheck.streaming.counts import load_sessions, search_coverage, store_counts
from shelfcheck.streaming.exceptions import live_exceptions
from shelfcheck.streaming.history import history_ingest, listing_changes
from shelfcheck.streaming.job import StreamJob
from shelfcheck.streaming.matching import search_listing_mismatch, uncatalogued_listings

__all__ = [
    "StreamJob",
    "history_ingest",
    "listing_changes",
    "live_exceptions",
    "load_sessions",
    "search_coverage",
    "search_listing_mismatch",
    "store_counts",
    "uncatalogued_listings",
]
