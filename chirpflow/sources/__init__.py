"""Readers for the landed tables, topics and raw JSON lines."""
