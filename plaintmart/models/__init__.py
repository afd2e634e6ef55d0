"""Models that transform raw data into the star schema: staging, categories, five dimensions and one fact table."""
