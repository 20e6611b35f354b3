"""Source schemas, file scans, the layered table store and the ingest jobs."""
