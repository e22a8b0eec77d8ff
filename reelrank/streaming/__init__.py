"""Continuous ingest of arriving rating files."""

from reelrank.streaming.ingest import start_ratings_stream

__all__ = ["start_ratings_stream"]
