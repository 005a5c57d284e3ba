"""Spark jobs for back-office data: client orders, a student register and shop sales."""

__version__ = "0.2.0"
