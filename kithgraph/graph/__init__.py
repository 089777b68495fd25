"""Iterative graph algorithms on DataFrames: components, distances, influence, cores, communities and cliques."""
