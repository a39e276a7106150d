"""Structured Streaming forms of the ingest jobs.

Each job reads a raw table as a stream of files, keeps its progress in a
checkpoint folder under the shared checkpoint directory and writes through
an exactly-once sink (Spark's file sink, or a ``foreachBatch`` writer whose
output for a batch id is overwritten, never appended, on replay). Running a
job again with the same checkpoint resumes where it stopped.
"""

from ledgerline.streaming.jobs import (
    entry_stream_quarantine,
    feed_stream_ingest,
    orders_incremental_ingest,
    orders_latest_upsert,
    orders_stream_monthly_totals,
    weather_stream_enrichment,
)

__all__ = [
    "entry_stream_quarantine", "feed_stream_ingest", "orders_incremental_ingest",
    "orders_latest_upsert", "orders_stream_monthly_totals", "weather_stream_enrichment",
]
