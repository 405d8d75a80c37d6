"""Utilities for reading source files and writing results to shared cluster storage."""
