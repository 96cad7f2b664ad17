"""A Spark sales warehouse that ingests transaction and catalog files and builds reports."""

__version__ = "0.1.0"
