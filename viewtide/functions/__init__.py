"""Column expressions for strict parsing of untrusted strings, tokenization and shared metrics."""
