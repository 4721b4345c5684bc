"""Reading the raw feeds and the stored tables."""
