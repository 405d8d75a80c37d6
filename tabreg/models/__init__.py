"""Fitting, scoring, inspection and persistence for the four regression models."""
