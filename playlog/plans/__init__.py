"""Queries over a folder of tables, file-to-file jobs and file landing."""
