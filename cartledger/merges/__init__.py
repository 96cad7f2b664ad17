"""Incremental merges that update tables from new batches without rereading earlier ones.

Every merge takes the raw rows of one or more complete batches and is idempotent.
"""
