"""Structured Streaming jobs, the tables their batches add to, and the incremental merge."""
