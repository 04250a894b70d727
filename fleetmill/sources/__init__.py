"""Data sources and sinks: raw tables, export directories, databases and the table store."""
