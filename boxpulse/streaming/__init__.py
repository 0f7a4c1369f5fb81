"""Structured Streaming jobs: ingest, failure feed, running counts and streaming k-means.

Every job reads raw records with a fixed schema, removes redelivered copies
with watermark-bounded state keyed by record_id, and writes each micro-batch
in `foreachBatch` to partitions keyed by the batch id with dynamic partition
overwrite, so a batch replayed after a restart rewrites exactly its own
output and the checkpoint makes the whole job exactly-once for file sinks.
"""
