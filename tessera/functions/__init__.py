"""Column expressions: encodings, split hashes, arrays and URL hosts."""
