"""Structured Streaming versions of the monitoring and operations jobs."""
