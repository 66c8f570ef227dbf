"""Column expressions for hashing, vertex colouring, parsing and basic statistics."""
