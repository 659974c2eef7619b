"""Curation suggestions: potential duplicate records and predicted types for records with no type."""
