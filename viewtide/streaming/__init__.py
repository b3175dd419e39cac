"""Structured Streaming jobs.

By default a job processes all available data, stops and returns its table. Rerunning it with the
same ``out_dir`` resumes from its checkpoint; ``every="1 minute"`` keeps it running instead.
"""
