"""Approximate queries with documented error bounds, backed by compact data sketches."""
