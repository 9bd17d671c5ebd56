"""Reusable DataFrame operators: per-key reduction, ranking, graphs, sketches, models."""
