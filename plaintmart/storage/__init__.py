"""Storage layer: Parquet tables in a warehouse, written so that interrupted jobs can be safely rerun."""
