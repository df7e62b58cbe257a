"""Column expressions that parse raw catalogue text."""
