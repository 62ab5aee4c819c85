"""Incremental ingest: batch upserts with a commit log and Structured Streaming jobs."""
