"""Change log jobs: merging changes, querying history and keeping derived data up to date."""
