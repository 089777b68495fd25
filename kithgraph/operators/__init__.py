"""Reusable DataFrame transformations on friend lists and profiles, from which the jobs are composed."""
