"""Batch jobs that write reports, exports and tables. Each is safe to rerun after an interruption."""
