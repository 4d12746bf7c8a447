"""Structured Streaming jobs: statement ingest, ledger upsert, monthly rollup."""
