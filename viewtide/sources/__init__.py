"""Data sources and sinks: datasets, maintained tables, topics and saved models."""
