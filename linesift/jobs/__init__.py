"""Batch jobs that read their input, apply operators and store the result."""
