"""Stock quote pipelines: exactly-once ingestion, publishing and price trend analysis."""
