"""Readers: change tables, message frames, schema registry, bronze JSON, JDBC snapshots."""
