"""Table cleaning and sales analytics for Apache Spark."""

__version__ = "0.1.0"
