"""Readers and writers for record files, progress logs and stored tables."""
from streamtally.sources.progress_log import read_event_log, read_progress, record_progress, write_progress_log
from streamtally.sources.tables import read_table, read_table_stream

__all__ = [
    
    "read_event_log", "read_progress", "record_progress", "write_progress_log", "read_table",
    "read_table_stream",
]
