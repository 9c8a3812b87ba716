"""Per-city time series analysis: heat waves, record highs, resampling, risk periods and baselines.

Windows partitioned by city alone contain one row per calendar day or distinct temperature, never
one per reading. Windows over readings use `operators.slices`.
"""
