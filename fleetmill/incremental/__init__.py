"""Tables loaded incrementally, one export at a time. Each load is idempotent and runs in a single transaction."""
