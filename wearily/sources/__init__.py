"""Data sources and sinks: tables, topics, message files and stored results."""
