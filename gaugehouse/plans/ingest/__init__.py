"""Ingestion jobs that turn station ids into stored facts: plan, fetch, validate and load."""
