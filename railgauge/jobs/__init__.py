"""Batch jobs that write to the warehouse. Each is safe to interrupt and rerun."""
