"""A Spark warehouse for measuring stations and the readings they report."""

__version__ = "0.2.0"
