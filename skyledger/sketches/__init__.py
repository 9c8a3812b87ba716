"""Approximate aggregations using compact, mergeable sketches that can be stored per day."""
