"""Structured Streaming jobs: submission validation, arrival lag, daily counts, live board, early stops."""
