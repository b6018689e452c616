"""Star-schema warehousing and sales analytics on Spark."""

__version__ = "0.1.0"
