"""Datasets for the dashboard's tables, charts and map. Rendering is handled by the front end."""
