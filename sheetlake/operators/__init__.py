"""Reusable table operators: text coercion, lineage, landing writes, graph components."""
