"""Readers and writers for input tables, lake layers and stored files."""
