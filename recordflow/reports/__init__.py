"""Read-only analyses of records, rules and discards."""
