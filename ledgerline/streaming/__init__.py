"""Structured Streaming jobs that keep the results up to date as rows
arrive, restartable from their checkpoints."""
