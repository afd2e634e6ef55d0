"""Dashboard metrics, filterable by category, year and state."""
