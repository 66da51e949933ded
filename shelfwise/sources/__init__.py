"""Readers and writers of the catalog tables and the crawler message log."""
