"""Data sources and sinks: tables, databases, directories, feed files and snapshots."""
