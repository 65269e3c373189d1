"""Structured Streaming jobs for scoring, segmentation and online learning."""
