"""Readers and writers for the raw inputs and the job outputs."""
