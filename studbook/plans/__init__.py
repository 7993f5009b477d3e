"""DataFrame transformations that define the breed catalogue's tables and reports."""
