"""Data sources and sinks: lake directories, the database and the catalog."""
