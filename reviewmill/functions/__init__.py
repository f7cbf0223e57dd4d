"""Column expressions for text metrics, cleaning, type coercion, CSV parsing and vectors."""
