"""Batch jobs that modify persisted state. Each is safe to interrupt at any point and rerun."""
