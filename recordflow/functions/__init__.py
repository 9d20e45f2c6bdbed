"""Column expressions for text cleaning, typed parsing, JSON, hashing and vectors."""
