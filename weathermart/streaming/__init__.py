"""Structured Streaming jobs over landing files, with exactly-once results across restarts.

These jobs accept arbitrarily late data, so no watermark could bound Spark's state store. Instead,
they keep all state in their own tables, and a micro-batch reads at most the dates or months it
affects. Always reset a checkpoint and the tables it writes to together.
"""
