"""Marker base class for objects that `persistence` can serialize."""


class Storable:
    """Marks a dataclass whose fields are plain values, arrays, DataFrames or other `Storable` dataclasses."""
