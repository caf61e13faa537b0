"""Shipment delay analytics on Spark: features, published-model scoring, evaluation and reports."""

__version__ = "0.1.0"
