"""Data sources and sinks: tables, topics, databases and file directories."""
