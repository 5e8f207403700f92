"""Declared schemas, readers for the academic records, and the tables that jobs write."""
