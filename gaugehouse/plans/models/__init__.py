"""Data sketches and machine learning models built on the stored readings."""
