"""Data sources and sinks: warehouse tables, the catalog, databases, pair files and scratch space."""
