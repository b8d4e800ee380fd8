"""Batch and streaming card-payment fraud detection and analytics on Spark."""

__version__ = "0.1.0"
