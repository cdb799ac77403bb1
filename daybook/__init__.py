"""Daybook is a Spark pipeline that turns messy multi-site daily CSV feeds into reliable metrics."""

__version__ = "0.1.0"
