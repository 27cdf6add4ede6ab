"""Campaign-day price and sales analytics for a marketplace, built on PySpark."""

__version__ = "0.1.0"
