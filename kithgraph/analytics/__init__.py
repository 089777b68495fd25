"""Exact analytics on the export: lookups, friend recommendations, tie strength, network structure, ages and locations."""
