"""Readers and writers for text exports, change logs, text reports and stored tables."""
