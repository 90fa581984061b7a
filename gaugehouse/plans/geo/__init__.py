"""Geospatial jobs that relate stations by location."""
