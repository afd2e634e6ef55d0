"""Machine learning models: adjusted timeliness, market segments, forecasts, dispute risk and narrative models."""
