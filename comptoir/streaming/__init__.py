"""Structured Streaming jobs: continuous feed ingest and running totals.

Every job keeps its progress in a Spark checkpoint folder (offsets, commits
and aggregation state), so stopping and restarting it -- or losing an
executor mid-batch -- neither loses nor repeats input.
"""
