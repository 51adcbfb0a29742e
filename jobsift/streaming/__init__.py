"""Structured Streaming jobs.

Each job takes streaming DataFrames and a table folder, and returns a ``DataStreamWriter`` for the
caller to configure with a trigger and start. By default late rows are never dropped, and results
do not depend on micro-batch boundaries. The ``stream_`` functions run a job over a replay of a
folder's tables and return its final state.
"""
