"""Spark jobs for keyed message topics and the changelog tables built from them."""

__version__ = "0.1.0"
