"""Read-only reports. Each takes DataFrames and has a ``*_query`` wrapper that loads them from a data directory."""
