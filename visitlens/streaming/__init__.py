"""Structured Streaming versions of the loads and reports.

Every query keeps its progress in a checkpoint folder and writes to sinks
that tolerate a replayed micro-batch, so a stopped query resumes where it
left off: file sinks commit each batch once through their own log, and the
``foreachBatch`` merges recompute the same partitions when a batch repeats.
"""
