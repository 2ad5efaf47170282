"""Data sources and sinks: input folders, topics, tables and serving targets."""
