"""Deterministic sketch- and sample-based approximations for queries that are too expensive to compute exactly."""
