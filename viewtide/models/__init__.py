"""Machine learning jobs: forecasting, categorization, peer grouping, topics and outlier detection."""
