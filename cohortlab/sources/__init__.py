"""Readers and writers: the study tables, the spec document, CSV/JSON files and table commits."""
