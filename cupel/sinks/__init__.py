"""Writers for full table overwrites, keyed merges and scratch storage."""
