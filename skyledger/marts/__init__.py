"""The staging view, the twelve marts built on it, and additional reports."""
