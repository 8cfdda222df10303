"""Approximate queries with documented error, based on sketches and sampling."""
