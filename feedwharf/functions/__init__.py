"""Column expressions for object keys, delimited text, type parsing and filter predicates."""
