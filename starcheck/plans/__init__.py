"""Load pipelines that populate the warehouse."""
