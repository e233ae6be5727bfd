"""Column expressions: tokenizing, lenient JSON amounts, encodings, formats."""
