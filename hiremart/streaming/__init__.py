"""Structured Streaming jobs that update stored tables as exports arrive in a landing folder.

Records can arrive months late and must not be dropped, so these jobs set no watermark. State is
stored on disk in RocksDB and checkpointed alongside the target table.
"""
