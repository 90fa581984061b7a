"""Intermediate results of the load and insight pipelines, for debugging unexpected output."""
