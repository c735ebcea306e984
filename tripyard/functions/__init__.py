"""Row-level transformations implemented as Column expressions."""
