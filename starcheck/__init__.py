"""Safe loads and data quality diagnostics for star-schema warehouse tables on Spark."""

__version__ = "0.1.0"
