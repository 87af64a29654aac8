"""Nearest-neighbour search as a spatial join. See `search` for the Spark logic and `boxes` for the geometry."""
