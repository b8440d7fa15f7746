"""CLI jobs that load files into tables. Every job is safe to rerun after an interruption."""
