"""Structured Streaming loaders: landed files in, store tables out.

Every stream runs ``foreachBatch`` with a checkpoint location, so progress is
durable and a restart resumes after the last finished micro-batch.  Spark may
replay the batch that was running when a job stopped; each handler is
idempotent (anti-join appends, per-batch partitions overwritten by batch id),
so a replay changes nothing.
"""
