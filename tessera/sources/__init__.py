"""Readers with declared schemas and writers for results."""
