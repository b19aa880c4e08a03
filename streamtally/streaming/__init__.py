"""Structured Streaming jobs: windowed counts over a landing folder, progress
ingest, live totals and metric relabelling export."""

from streamtally.streaming.jobs import (
    live_input_totals, start_live_input_totals, start_progress_ingest, start_relabel_export, start_window_counts,
)

__all__ = [
    "live_input_totals", "start_live_input_totals", "start_progress_ingest", "start_relabel_export",
    "start_window_counts",
]
