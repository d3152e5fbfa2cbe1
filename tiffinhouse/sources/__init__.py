"""Readers for the three source systems and their extracts."""
