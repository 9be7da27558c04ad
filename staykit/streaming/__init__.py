"""Incremental versions of the review and calendar summaries.

Rows arrive through Structured Streaming file sources. Aggregates are kept
in Spark's checkpointed state store and emitted in update mode; each
micro-batch is upserted into a listing- or month-keyed table through
``foreachBatch``. Each batch id has its own version with the rows it changed,
so a batch that is replayed after a restart rewrites the same version: no row
is lost or counted twice.
"""
