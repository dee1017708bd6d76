"""Catalog tables, table versions and exactly-once appends."""
