"""Consumer-complaint analytics on Apache Spark: ingestion, modelling, validation and reporting."""

__version__ = "0.1.0"
