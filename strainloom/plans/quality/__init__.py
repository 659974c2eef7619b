"""Data quality checks for dirty text, unknown codes, key violations and missing links in the catalogue."""
