"""Approximate aggregations with documented error, using fixed-size sketches that are built map-side and merged."""
