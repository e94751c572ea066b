"""A layered flight, airport and weather warehouse built with PySpark."""

__version__ = "0.1.0"
