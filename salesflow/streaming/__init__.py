"""Structured Streaming jobs over landing folders.

Every job reads files as they land, keeps its progress in a checkpoint and
can be stopped and restarted at any micro-batch.  Jobs whose result is a
table maintained across batches write one version of it per micro-batch,
named after the batch id; rerunning a batch after a failure rewrites the same
version from the previous one, so a replay changes nothing.
"""
