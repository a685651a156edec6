"""Batch data movement jobs: ingest, republish, redrive and compaction."""
