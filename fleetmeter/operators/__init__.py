"""Reusable DataFrame transformations over meter readings."""
