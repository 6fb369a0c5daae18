"""End-to-end jobs that ingest deliveries and change feeds and write tables."""
