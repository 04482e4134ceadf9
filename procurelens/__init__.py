"""Supplier scoring and purchase-tax reconciliation on Apache Spark."""

__version__ = "0.1.0"
