"""Structured Streaming versions of the incremental jobs.

Sources are landing folders that receive one parquet file per delivery. Each
job keeps its progress and state in a checkpoint folder, so a restarted query
resumes after the last committed micro-batch, and writes its output in a way
that replaying a batch cannot duplicate: the file sink's commit log for
appended rows, and a per-batch overwrite for running aggregates.
"""
