"""Structured Streaming versions of ingestion and the stateful price views.

Every query keeps its progress in a checkpoint folder, so a stopped query
resumes where it stopped.  Sinks are either Spark's file sink (exactly
once through its commit log) or ``foreachBatch`` writes into a folder per
batch id, which a replayed batch overwrites with the same rows.
"""
