"""Readers, schemas and validity rules for the input tables, and the prediction sink."""
