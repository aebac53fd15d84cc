"""Pacelake: a multi-athlete running analytics warehouse built on PySpark."""

__version__ = "0.1.0"
