"""Structured Streaming variants: the execution table over an appended ledger, archive ingest."""
