"""Readers, writers, table schemas and catalog helpers."""
