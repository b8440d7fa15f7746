"""Data quality reports on the sources and on rows dropped by cleaning or the weather join."""
