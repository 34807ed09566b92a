"""Incremental jobs on Structured Streaming: positions, the price board and the history."""
