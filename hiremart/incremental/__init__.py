"""Incremental updates that apply batches of changes to stored tables without a full rebuild."""
