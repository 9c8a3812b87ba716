"""Structured Streaming jobs that update tables incrementally as files land.

Late rows must never be dropped, so Spark's state store cannot be bounded by a watermark. State
that grows over time is instead stored in the output table, partitioned by period, and each batch
touches only the affected partitions. Jobs that depend on arrival order persist one small state row
per city between batches and scan each batch in slices, so a skewed city is never processed by a
single task.
"""
