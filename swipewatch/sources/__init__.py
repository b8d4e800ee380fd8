"""Transaction data sources: stored tables, topics and the schema registry."""
