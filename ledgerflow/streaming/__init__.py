"""Structured Streaming jobs over the landing folder and the ledger."""
