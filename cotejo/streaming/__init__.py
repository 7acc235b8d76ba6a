"""Structured Streaming jobs that update tables incrementally as files and loads arrive.

Loads can arrive weeks late and must not be dropped, so no job sets a watermark. State rows are small, but
state grows with the number of keys; use the RocksDB state store on a cluster.
"""
