"""Models trained on tick data. Each has a ``*_query`` variant that reads its input from a data directory."""
