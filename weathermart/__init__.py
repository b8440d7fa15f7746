"""Spark jobs that join supermarket sales to daily weather and publish a star schema."""
