"""Reusable DataFrame transformations: spatial joins, profiles and statistics."""
