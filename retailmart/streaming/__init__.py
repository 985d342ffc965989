"""Structured Streaming versions of the batch jobs.

Each job starts and returns a streaming query. Queries resume from checkpoints stored in the warehouse, never drop late
data, and produce the same final tables regardless of input order, batching or restarts. Without ``every``, a query
processes all available data and stops; with a trigger interval such as ``every="1 minute"``, it keeps running. A query
started inside a scratch scope must terminate before that scope exits.
"""
