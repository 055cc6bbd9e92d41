"""Structured Streaming jobs.

Each module has a class that runs on any streaming DataFrame with the required columns, and a
function that backfills its output by replaying the logged table through it.
"""
