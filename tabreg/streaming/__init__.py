"""Structured Streaming jobs that keep cleaned tables, profiles, scores and a model up to date."""
