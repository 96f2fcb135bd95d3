"""Column expressions for periods, measures, name normalization and string parsing."""
