"""Structured Streaming forms of the incremental warehouse steps.

Every stream here reads Parquet files as they appear in a folder, keeps its
progress in a checkpoint folder, and runs with ``availableNow`` by default:
it processes everything present, then stops, so a scheduler can run it like
a batch job and a restart resumes where the last committed micro-batch
ended. Sinks are either Spark's exactly-once file sink or ``foreachBatch``
writers that replace a whole micro-batch partition, so a replayed
micro-batch leaves the same result.
"""
