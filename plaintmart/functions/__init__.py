"""Scalar business rules as column expressions. All of them run inside the JVM."""
