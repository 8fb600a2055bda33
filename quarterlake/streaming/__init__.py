"""Structured Streaming jobs: incremental ledger totals, archive ingestion and
request answering. Progress lives in each query's checkpoint folder, so a
restart resumes without loss or double counting."""
