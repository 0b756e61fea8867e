"""Data sources and sinks: input tables and data lake zones."""
