"""Batch jobs that write files or tables, publish views, or persist state between runs.

Each job can be called as ``job(spark, source)`` and returns its main result. If no output directory
is given, it writes to a new one under the session's checkpoint directory.
"""
