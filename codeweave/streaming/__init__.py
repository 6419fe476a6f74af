"""Structured Streaming versions of the tagging and visit-total jobs."""
