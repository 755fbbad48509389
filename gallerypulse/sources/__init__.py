"""Data sources and sinks: files, the message feed, the warehouse and databases."""
