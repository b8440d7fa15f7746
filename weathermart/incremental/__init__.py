"""Incremental loads that apply late-arriving data without rebuilding or rekeying stored tables."""
