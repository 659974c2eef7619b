"""Routine catalogue operations: data exchange with the live database and nightly job orchestration."""
