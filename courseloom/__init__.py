"""Courseloom: import, search, summarise and recommend a course catalog on Spark."""

__version__ = "0.1.0"
