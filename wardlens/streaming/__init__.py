"""Structured Streaming versions of scoring, validation, merging and the monthly mart.

Each function takes a streaming DataFrame and an output folder, and returns the started query. The
folder also holds the query's checkpoint, so restarting with the same folder resumes it. No query
uses a watermark, so late data is always processed.
"""
