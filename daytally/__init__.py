"""Daily reconciliation of customers, orders and items on Apache Spark."""

__version__ = "0.1.0"
