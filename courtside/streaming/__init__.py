"""Structured Streaming jobs: the change-feed replication stream."""
