"""Structured Streaming jobs that update warehouse tables as data arrives."""
