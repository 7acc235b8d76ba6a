"""Queries over a lakehouse. Each is a function that takes ``(spark, source)`` and returns a DataFrame.

``source`` is a :class:`cotejo.Layout`, or the directory containing the tables of the default layout.
The ``sql`` directory has plain SQL equivalents of most queries, which the tests use as reference implementations.
"""
