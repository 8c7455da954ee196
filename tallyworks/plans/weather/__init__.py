"""Weather readings: polling, ingestion, migration, maintenance and reports."""
