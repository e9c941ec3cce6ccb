"""Structured Streaming jobs: exactly-once change delivery, final window counts, live document tables.

Every job reads a folder of Parquet files as a stream with a fixed schema,
keeps its progress in a checkpoint folder and writes its output so that a
stopped or failed run restarts where it left off without loss or double
counting: micro-batches write idempotently, keyed by batch id, and documents
are upserted by rewriting only the hash buckets that hold touched uris.
"""
