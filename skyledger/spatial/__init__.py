"""Spatial analyses: consistency checks, gap filling, maps, regions and storms.

A *place* is a row in the coordinate lookup table. Observations join to it on the lowercased city
name. A *site* is a coordinate pair, which several places may share.
"""
