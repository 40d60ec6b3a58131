"""Composite jobs that write: collect, transform, report, publish, incremental upkeep."""
