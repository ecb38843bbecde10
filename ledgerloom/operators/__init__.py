"""Job-independent DataFrame operators for versioning, merging, ordering and graphs."""
