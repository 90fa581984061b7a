"""Reports on temperature and wind."""
