"""Column expressions the report is computed with."""
