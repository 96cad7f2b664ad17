"""Batch jobs that load deliveries into raw tables and build the curated tables and reports."""
