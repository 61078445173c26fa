"""Catalog tables, idempotent batch commits, schema evolution and topic folders."""
