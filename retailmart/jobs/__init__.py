"""Batch jobs. Each reads and writes persisted tables and is safe to rerun after an interruption."""
