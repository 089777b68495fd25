"""Incremental updates and change history for the stored link and profile tables."""
