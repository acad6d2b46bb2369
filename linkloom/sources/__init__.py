"""Data sources: stored tables, paginated listings, linked documents, JSON files and the live service."""
