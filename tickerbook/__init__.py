"""Listed-company financial data engine on Spark: landed payloads to typed tables and measures."""
