"""Listening-history analytics on Spark.

``playlog.plans.batch`` holds the ready queries over a folder of tables,
``playlog.plans.jobs`` the file-to-file jobs, ``playlog.streaming.jobs`` the
stream jobs; the operators they are made of live in ``playlog.operators``.
"""
