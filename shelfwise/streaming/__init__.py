"""Structured Streaming jobs over the growing ledger, bills and order feed."""
