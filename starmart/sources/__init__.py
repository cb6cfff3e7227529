"""Readers for the order-entry system's tables: declared schemas, load windows and CSV extracts."""
