"""Data quality reports on invalid values, gaps, inconsistent names and payload schema drift."""
