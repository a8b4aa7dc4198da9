"""Structured Streaming versions of the weekly aggregations.

Each stream keeps its aggregate state in Spark's state store, emits changed
groups in update mode, and merges them with ``foreachBatch`` into a
partitioned group table (:mod:`sentinela.sources.store`). A batch that is
replayed after a restart finds its commit record and is skipped, so the
table never counts a row twice; the checkpoint folder lets a stopped query
resume where it stopped. No watermark is set: late rows must still update
old weeks, and the state is bounded by weeks x municipalities x test types.
"""
