"""Structured Streaming versions of the series and bilateral-table maintenance."""
