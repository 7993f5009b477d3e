"""Data sources and sinks: input tables, the raw folder and the warehouse."""
