"""Structured Streaming jobs: micro-batches that keep their changes beside a stored table, with a checkpoint.

Every stream uses ``foreachBatch``.  A batch that is marked as done is skipped,
so a restart that replays the last batch neither loses nor repeats it.  No
watermark is set: late mail is merged like any other.
"""
