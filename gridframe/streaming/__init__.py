"""Incremental loads of newly landed files with Structured Streaming."""

from gridframe.streaming.incremental import incremental_ingest, landed_stream

__all__ = ["incremental_ingest", "landed_stream"]
