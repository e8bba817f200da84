"""Profile, clean, chart and model retail purchase records with PySpark."""

__version__ = "0.1.0"
