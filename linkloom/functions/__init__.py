"""Catalog-independent column expressions for JSON strings, nested arrays and rows."""
