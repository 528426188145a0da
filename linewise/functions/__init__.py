"""Column expressions: strict field parsing, tokens and text lengths, AES field encryption."""
