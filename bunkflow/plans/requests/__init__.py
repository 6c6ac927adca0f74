"""Parse the table service's request log and replay its changes against the tables."""
