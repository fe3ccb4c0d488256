"""Structured Streaming jobs: trip-file ingestion, live totals with corrections, watermarked departures, rider upserts."""
