"""Readers and writers for raw trade data."""
