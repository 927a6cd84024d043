"""Structured Streaming versions of the incremental jobs.

Every job reads its feed as a file stream with the declared schema, keeps
its progress (offsets and operator state) in a checkpoint folder, and can be
stopped and restarted at any point: on restart it resumes after the last
committed micro-batch.  Sinks are idempotent per batch, so a batch replayed
after a failure does not double anything.
"""
