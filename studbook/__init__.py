"""Studbook turns daily JSON snapshots of a dog-breed catalogue into typed, tested tables."""

__version__ = "0.1.0"
