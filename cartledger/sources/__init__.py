"""Readers and writers for feeds, landing folders, warehouse tables and SQL databases."""
