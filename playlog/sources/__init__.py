"""Readers of stored tables and raw log lines, and CSV and text writers."""
