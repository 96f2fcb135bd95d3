"""Output storage: shared folders, intermediate tables and atomically replaced tables."""
