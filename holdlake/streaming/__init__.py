"""Structured Streaming jobs.

Micro-batches are written with ``foreachBatch`` into batch-scoped folders in
overwrite mode, so a micro-batch that Spark replays after a failure replaces
its own earlier output instead of duplicating it.  Together with the query
checkpoint this gives exactly-once tables across restarts.
"""
