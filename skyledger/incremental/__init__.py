"""Incremental tables that are updated one batch at a time and always match a full rebuild.

Each exposes `apply(batch_no, batch_df)` and `read()`. Batch numbers increase monotonically and
applying a batch is idempotent, so the same classes work for both nightly and streaming jobs.
"""
