"""Structured Streaming jobs that keep ledger outputs current as lines are loaded."""
