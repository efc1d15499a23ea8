"""Read-only reports. Each public report takes a SparkSession and the input data directory."""
