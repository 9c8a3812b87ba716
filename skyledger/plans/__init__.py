"""Batch jobs that write tables: ingest, transform, marts, the daily run, export and maintenance."""
