"""Structured Streaming jobs: landing files and feeds in, partitioned summaries and tables out, restartable from a checkpoint."""
