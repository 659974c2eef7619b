"""Archived exports: retention, snapshot loading and change history."""
