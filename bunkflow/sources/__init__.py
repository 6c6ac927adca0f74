"""Table sources and sinks: schema definitions, files, relational databases and persisted results."""
