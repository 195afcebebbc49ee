"""Customer portfolios, visit times and route plans for field sales, on Apache Spark."""

__version__ = "0.1.0"
