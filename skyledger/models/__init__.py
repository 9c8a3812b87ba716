"""Models for forecasting, imputation, climate clustering and per-city baselines.

Global models are fitted with Spark ML. Per-city models are solved in closed form from aggregated
sums, so a city's rows never have to be collected in a single task or on the driver.
"""
