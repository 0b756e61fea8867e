"""Structured Streaming jobs that keep lake tables up to date.

Runs can arrive days late and must not be dropped, so no job sets a watermark. Long-term state is
persisted in the lake, where old windows are not processed unless late data affects them. Spark's
state store holds only state that scales with the number of flights rather than rows.

Each job takes its input streams and a lake and returns the running query. Without an `interval` it
processes the available data and stops; on restart it resumes from its checkpoint. Every sink is
idempotent, so Spark can safely retry a micro-batch after a failure.
"""
