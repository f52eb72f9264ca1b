"""Readers for the corpus inputs, stage tables and quarantine of malformed rows."""
