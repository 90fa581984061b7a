"""Data quality audits for documents, constraints, coverage and sensors."""
