"""Spark batch and streaming analytics for polled video and channel counters."""

__version__ = "0.1.0"
