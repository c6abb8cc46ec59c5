"""Structured Streaming jobs that update tables incrementally.

Records can arrive weeks late, duplicates can be arbitrarily far apart, and no data may be lost. The
jobs therefore set no watermark and keep their state in RocksDB, on disk rather than on the heap.
"""
