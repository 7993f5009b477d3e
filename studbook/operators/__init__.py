"""Generic distributed DataFrame transformations with no breed-specific logic."""
