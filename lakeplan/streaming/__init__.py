"""Structured Streaming versions of the incremental jobs.

Each job reads its input table as a stream of landed Parquet files with a
declared schema, processes micro-batches with ``foreachBatch`` into keyed
tables whose writes are named by batch id, and keeps its stream checkpoint
in the shared folder, so a stopped job restarts where it left off without
losing or duplicating rows.
"""
