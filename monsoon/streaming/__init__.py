"""Structured Streaming: topic decoding, the order/weather interval join, live scoring, file ingest."""
