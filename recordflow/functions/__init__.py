"""Column expressions for validation rules, derived fields, field paths, JSON parsing and timestamps."""
