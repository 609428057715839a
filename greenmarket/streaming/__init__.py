"""Structured Streaming jobs over arriving sales lines.

Sales lines arrive as Parquet files in a landing folder.  Each job keeps its
progress (and, for running totals, its aggregation state) in a checkpoint
folder, so it can be stopped and restarted any number of times without
losing or double counting a line.
"""
