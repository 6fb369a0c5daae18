"""Input format readers and table storage."""
