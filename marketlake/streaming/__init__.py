"""Structured Streaming jobs."""

from marketlake.streaming.sentiment_stream import (
    HEADLINE_SCHEMA,
    MIX_TABLE,
    current_mix,
    run_sentiment_stream,
    sentiment_counts_stream,
)

__all__ = ["HEADLINE_SCHEMA", "MIX_TABLE", "current_mix", "run_sentiment_stream", "sentiment_counts_stream"]
