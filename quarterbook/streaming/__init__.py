"""Structured Streaming forms of the ingest and of the operator-period totals.

Sources are file streams over a landing folder: every new Parquet file is new input. Sinks
write one folder per micro-batch id with overwrite, so a batch replayed after a failure
replaces its own output instead of adding to it; together with the checkpoint this makes each
input file count exactly once across stops and restarts.
"""
