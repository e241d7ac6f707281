"""Structured Streaming jobs over the activity feed and invoice batches.

All of them follow one pattern.  Each micro-batch is handled in
``foreachBatch`` and written to a folder named after its batch id with
``overwrite``, so a batch replayed after a failure replaces its own output
instead of duplicating it, and the streaming checkpoint makes a restarted
query resume after the last committed batch.  Results are computed on read
from what the batches wrote.
"""
