"""Data sources: the input tables with their declared schemas, and the source API's JSON responses."""
