"""martkit: a Spark library that builds and incrementally refreshes a retail and loyalty
star schema from raw landing feeds."""

__version__ = "0.1.0"
