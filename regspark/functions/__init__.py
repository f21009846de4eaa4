"""Column expressions: cleaning rules, code lists and geometry."""
