"""Typed scans of stored tables and parsing of the raw request log."""
